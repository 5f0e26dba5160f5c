-- uses: conformed, readings
-- Every conformed row with the preferred reading, and the number of readings, of each of its times.
SELECT * FROM conformed LEFT JOIN (
    SELECT file_pos,
           max(reading) FILTER (column_name = 'departure_datetime' AND preference = 0) AS departure,
           max(reading) FILTER (column_name = 'arrival_datetime' AND preference = 0) AS arrival,
           max(reading) FILTER (column_name = 'booking_datetime' AND preference = 0) AS booking,
           list(reading) FILTER (column_name = 'departure_datetime') AS departures,
           list(reading) FILTER (column_name = 'arrival_datetime') AS arrivals,
           list(reading) FILTER (column_name = 'booking_datetime') AS bookings
    FROM readings GROUP BY file_pos
) USING (file_pos)
