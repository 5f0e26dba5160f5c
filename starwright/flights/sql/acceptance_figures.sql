-- uses: valid_rows
SELECT (SELECT count(*) FROM flight_records) AS received, count(*) AS transformed,
       count(*) - count(DISTINCT record_id) AS repeated_record_ids,
       count(*) - count(DISTINCT passenger_id) AS repeated_passenger_ids, count(DISTINCT airline_code) AS airline_count,
       (SELECT count(*) FROM (SELECT origin_airport FROM valid_rows UNION SELECT destination_airport FROM valid_rows))
           AS airport_count,
       count(*) FILTER (sales_channel = 'DESCONOCIDO') AS unknown_channel,
       count(*) FILTER (status = 'CANCELLED') AS cancelled, count(*) - count(passenger_age) AS null_ages,
       count(*) - count(passenger_nationality) AS null_nationalities, count(*) FILTER (candidates = 1) AS unique_times,
       count(*) FILTER (candidates > 1) AS tie_broken_times, max(candidates) AS max_candidates,
       min(lead_days) AS min_lead_days, max(lead_days) AS max_lead_days,
       min(residual_min) AS min_residual, max(residual_min) AS max_residual,
       count(DISTINCT record_id) = (SELECT count(*) FROM flight_records) AS accepted
FROM valid_rows
