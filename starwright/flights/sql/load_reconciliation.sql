-- uses: date_dimension, quality_control
SELECT * FROM (
    SELECT (SELECT count(*) FROM flight_records) AS staging_rows, count(*) AS fact_rows,
           count(DISTINCT record_id) AS record_ids,
           (SELECT count(*) FROM conformed ANTI JOIN facts USING (record_id)) AS staging_without_fact,
           (SELECT count(*) FROM facts ANTI JOIN conformed USING (record_id)) AS facts_without_staging,
           count(*) - count(seat) AS null_seats, count(*) - count(arrival_ts) AS null_arrivals,
           count(DISTINCT passenger_id) FILTER (passenger_age IS NULL) AS null_ages,
           count(DISTINCT passenger_id) FILTER (passenger_nationality IS NULL) AS null_nationalities,
           count(*) FILTER (status = 'CANCELLED') AS cancelled,
           count(*) FILTER (status = 'CANCELLED' AND concat(arrival_ts, duration_min, delay_min, seat) = '')
               AS cancelled_consistent,
           count(*) FILTER (status <> 'CANCELLED' AND (seat || arrival_ts || duration_min || delay_min) IS NULL)
               AS flown_with_nulls
    FROM facts
)
POSITIONAL JOIN (SELECT * EXCLUDE (records, record_ids) FROM quality_control)
POSITIONAL JOIN (SELECT count(*) AS dim_date FROM date_dimension)
POSITIONAL JOIN (
    SELECT count(DISTINCT airline_code) AS dim_airline,
           (SELECT count(*) FROM (SELECT origin_airport FROM facts UNION SELECT destination_airport FROM facts))
               AS dim_airport,
           count(DISTINCT passenger_id) AS dim_passenger, count(DISTINCT aircraft_type) AS dim_aircraft,
           count(DISTINCT cabin_class) AS dim_cabin, count(DISTINCT status) AS dim_status,
           1 + count(DISTINCT nullif(sales_channel, 'DESCONOCIDO')) AS dim_channel,
           count(DISTINCT payment_method) AS dim_payment, count(DISTINCT currency) AS dim_currency
    FROM facts
)
POSITIONAL JOIN (SELECT min(fecha) AS first_date, max(fecha) AS last_date FROM date_dimension)
