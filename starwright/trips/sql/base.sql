SELECT pickup_datetime::DATE AS pickup_date, pickup_datetime, dropoff_datetime, vendor_id,
       coalesce(passenger_count, 0) AS passenger_count, trip_distance, rate_code, store_and_fwd_flag, payment_type,
       fare_amount, total_amount, tip_amount, pickup_location_id, dropoff_location_id,
       hour(pickup_datetime)::INT AS pickup_hour, (dayofweek(pickup_datetime) + 1)::INT AS pickup_weekday,
       date_sub('second', pickup_datetime, dropoff_datetime) AS duration_seconds
FROM taxi_trips
WHERE year(pickup_datetime) = 2022 AND dropoff_datetime > pickup_datetime
  AND COLUMNS('trip_distance|fare_amount|total_amount') > 0
  AND length(pickup_location_id) * length(dropoff_location_id) > 0
