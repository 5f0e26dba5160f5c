-- uses: base
SELECT CASE WHEN month(pickup_date) <= 8 THEN 'TRAIN' WHEN month(pickup_date) <= 10 THEN 'VALIDACION' ELSE 'TEST' END
           AS split_name,
       count(*) AS trips, min(pickup_date) AS first_date, max(pickup_date) AS last_date,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM base WHERE month(pickup_date) < 12 GROUP BY split_name
