-- uses: conformed, readings
WITH booked AS (
    SELECT file_pos, d.reading AS departure_ts, b.reading AS booking_ts, d.preference AS d, b.preference AS b,
           date_diff('minute', b.reading, d.reading) / 1440 AS lead_days
    FROM readings d JOIN readings b USING (file_pos)
    WHERE d.column_name = 'departure_datetime' AND b.column_name = 'booking_datetime' AND lead_days BETWEEN 1 AND 121
), fitting AS (
    SELECT booked.*, a.reading AS arrival_ts, a.preference AS a,
           date_diff('minute', departure_ts, a.reading) - duration_min - delay_min AS residual
    FROM booked JOIN conformed USING (file_pos) JOIN readings a USING (file_pos)
    WHERE a.column_name = 'arrival_datetime' AND status IS DISTINCT FROM 'CANCELLED'
      AND a.reading >= departure_ts AND residual BETWEEN -10 AND 25
    UNION ALL
    SELECT booked.*, NULL, 0, NULL
    FROM booked JOIN stripped USING (file_pos)
    WHERE upper(status) = 'CANCELLED' AND coalesce(arrival_datetime, duration_min, delay_min) IS NULL
)
SELECT file_pos, departure_ts, arrival_ts, booking_ts, count(*) OVER (PARTITION BY file_pos)::INT AS candidates,
       residual::INT AS residual_min, lead_days
FROM fitting QUALIFY row_number() OVER (PARTITION BY file_pos ORDER BY abs(residual), d + b + a, d, b, a) = 1
