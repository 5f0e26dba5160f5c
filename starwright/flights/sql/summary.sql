-- uses: facts
-- Here and in the other reports, a mean is rounded half up in integers: (2 * cents + n) // (2 * n).
SELECT count(*) AS records, count(DISTINCT record_id) AS record_ids, count(DISTINCT passenger_id) AS passengers,
       count(DISTINCT (airline_code, flight_number, origin_airport, destination_airport, departure_ts)) AS flights,
       sum(ticket_price_usd_est) AS total_usd,
       ((200 * total_usd)::BIGINT + records) // (2 * records) * 0.01 AS avg_usd,
       (200 * sum(duration_min)::BIGINT + count(duration_min)) // (2 * count(duration_min)) * 0.01 AS avg_duration_min,
       (200 * sum(delay_min)::BIGINT + count(delay_min)) // (2 * count(delay_min)) * 0.01 AS avg_delay_min
FROM facts
