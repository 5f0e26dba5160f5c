-- uses: base
-- The hash sample without its trip ids, whose values are free.
SELECT pickup_date, pickup_datetime, fare_amount, trip_distance, passenger_count, pickup_hour, pickup_weekday,
       month(pickup_date)::INT AS pickup_month, vendor_id, pickup_location_id, dropoff_location_id,
       pickup_month IN (9, 10) AS is_validation
FROM base
WHERE pickup_month < 12
  AND ('0x' || md5(concat_ws('|', strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), printf('%.2f', trip_distance),
                             pickup_location_id, dropoff_location_id))[:8])::BIGINT % 500 = 0
