-- uses: resolved_times
WITH verdicts AS (
    SELECT file_pos,
           c.record_id > 0 AS record_id,
           c.airline_name IS NOT NULL AS airline,
           starts_with(c.flight_number, c.airline_code) AS flight_number,
           c.origin_airport LIKE '___' AND c.destination_airport LIKE '___'
               AND c.origin_airport <> c.destination_airport AS airports,
           c.status IN ('ON_TIME', 'DELAYED', 'CANCELLED', 'DIVERTED') AS status,
           file_pos IN (SELECT file_pos FROM resolved_times) AS times,
           c.duration_min > 0 OR c.status = 'CANCELLED' AS duration,
           CASE c.status WHEN 'DELAYED' THEN c.delay_min > 0 WHEN 'ON_TIME' THEN c.delay_min = 0
                         WHEN 'DIVERTED' THEN c.delay_min = 0 ELSE true END AS delay,
           c.passenger_id IS NOT NULL AS passenger_id,
           c.passenger_gender IS NOT NULL AS gender,
           s.passenger_age IS NULL OR c.passenger_age BETWEEN 0 AND 120 AS age,
           coalesce(c.passenger_nationality LIKE '__', true) AS nationality,
           c.payment_method IS NOT NULL AS payment,
           c.ticket_price >= 0 AND c.ticket_price_usd_est >= 0 AS prices,
           c.currency LIKE '___' AS currency,
           c.bags_checked >= 0 AND c.bags_checked <= c.bags_total AS bags
    FROM conformed c JOIN stripped s USING (file_pos)
)
SELECT file_pos, rule_name
FROM verdicts UNPIVOT INCLUDE NULLS (met FOR rule_name IN (COLUMNS(* EXCLUDE (file_pos))))
WHERE met IS NOT TRUE
