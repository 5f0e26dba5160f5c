-- uses: preferred_times
WITH evidence AS (
    SELECT *,
           CASE WHEN len(departures) = 1 AND len(arrivals) = 1 AND status IS DISTINCT FROM 'CANCELLED'
                THEN date_diff('minute', departures[1], arrivals[1]) - duration_min - delay_min END AS residual,
           CASE WHEN len(departures) = 1 AND len(bookings) = 1 AND bookings[1] <= departures[1]
                THEN date_diff('minute', bookings[1], departures[1]) / 1440 END AS lead_days
    FROM preferred_times
)
SELECT count(*) FILTER (arrival < departure) AS naive_arrival_before_departure,
       count(*) FILTER (booking > departure) AS naive_booking_after_departure,
       count(residual) AS residual_rows, min(residual) AS min_residual, max(residual) AS max_residual,
       count(lead_days) AS lead_rows, min(lead_days) AS min_lead_days, max(lead_days) AS max_lead_days
FROM evidence
