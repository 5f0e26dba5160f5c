SELECT count(*) AS total_rows, total_rows - count(pickup_datetime) AS null_pickup,
       total_rows - count(dropoff_datetime) AS null_dropoff,
       count(*) FILTER (dropoff_datetime <= pickup_datetime) AS invalid_duration,
       count(*) FILTER (year(pickup_datetime) <> 2022) AS outside_2022,
       total_rows - count(*) FILTER (trip_distance > 0) AS bad_distance,
       total_rows - count(*) FILTER (fare_amount > 0) AS bad_fare,
       total_rows - count(*) FILTER (total_amount > 0) AS bad_total,
       total_rows - count(nullif(pickup_location_id, '')) AS missing_origin,
       total_rows - count(nullif(dropoff_location_id, '')) AS missing_destination,
       total_rows - count(passenger_count) AS null_passengers,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM taxi_trips
