-- uses: base
-- A trip is at or before the cut exactly if fewer than four fifths of the trips are earlier.
SELECT split_name, count(*) AS trips, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       sum(fare_amount) AS fare_sum
FROM (SELECT *, if(5 * (rank() OVER (ORDER BY pickup_datetime) - 1) < 4 * count(*) OVER (), 'TRAIN', 'VALIDACION')
                AS split_name
      FROM base WHERE month(pickup_date) <= 10 AND fare_amount BETWEEN 2 AND 250)
GROUP BY split_name
