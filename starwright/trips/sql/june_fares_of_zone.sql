-- uses: base
SELECT unnest(['plain', 'partitioned']) AS layout, count(*) AS trips,
       round((1000 * sum(fare_amount))::BIGINT // count(*) * 0.001, 2) AS avg_fare, sum(fare_amount) AS fare_sum
FROM base WHERE month(pickup_date) = 6 AND pickup_location_id = '161'
