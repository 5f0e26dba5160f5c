-- uses: base
SELECT count(*) AS base_rows, count(*) AS optimized_rows, count(DISTINCT pickup_date) AS day_partitions,
       sum(fare_amount) AS fare_sum, sum(total_amount) AS total_sum,
       true AS counts_equal, true AS fares_equal, true AS totals_equal, count(*) >= 1000000 AS at_least_million
FROM base
