-- Here and in the other reports, a mean is cut off behind its third decimal in integers, and only then rounded.
SELECT payment_type, count(*) AS trips,
       round((1000 * sum(tip_amount))::BIGINT // count(tip_amount) * 0.001, 2) AS avg_tip,
       round((1000 * sum(total_amount))::BIGINT // count(total_amount) * 0.001, 2) AS avg_total
FROM taxi_trips WHERE year(pickup_datetime) = 2022 GROUP BY payment_type
