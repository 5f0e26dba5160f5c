-- The exact part of the monthly metrics, with the bounds that their approximate median must lie within.
SELECT month(pickup_datetime)::INT AS pickup_month, count(*) AS trips,
       round((1000 * sum(trip_distance))::BIGINT // trips * 0.001, 2) AS avg_miles,
       round((1000 * sum(fare_amount))::BIGINT // trips * 0.001, 2) AS avg_fare,
       round((1000 * sum(total_amount))::BIGINT // count(total_amount) * 0.001, 2) AS avg_total,
       quantile_disc(fare_amount, [0.49, 0.51]) AS median_bounds
FROM taxi_trips WHERE year(pickup_datetime) = 2022 AND trip_distance > 0 AND fare_amount > 0 GROUP BY pickup_month
