-- uses: stripped
WITH integers AS (
    SELECT file_pos,
           TRY_CAST(regexp_extract(record_id, '^[+-]?\d+$') AS BIGINT) AS record_id,
           TRY_CAST(regexp_extract(COLUMNS('_min$|_age$|^bags_'), '^[+-]?\d+$') AS INT)
    FROM stripped
), cents AS (
    SELECT file_pos,
           100 * TRY_CAST(regexp_extract(replace(COLUMNS('^ticket_'), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)$')
                          AS DECIMAL(32, 20))
    FROM stripped
), prices AS (
    SELECT file_pos,
           TRY_CAST(if(abs(COLUMNS('^ticket_')) % 2 = 0.5, trunc(COLUMNS('^ticket_')), round(COLUMNS('^ticket_')))
                    ::DECIMAL(20, 0) * 0.01 AS DECIMAL(12, 2))
    FROM cents
), codes AS (
    SELECT file_pos, upper(COLUMNS(* EXCLUDE (file_pos))) FROM stripped
)
SELECT file_pos, i.record_id, c.airline_code, a.airline_name, flight_number, origin_airport, destination_airport,
       i.duration_min, status, i.delay_min, coalesce(aircraft_type, '') AS aircraft_type,
       coalesce(cabin_class, '') AS cabin_class, seat,
       TRY_CAST(regexp_extract(replace(trim(passenger_id, '{}'), '-', ''), '^[0-9A-F]{32}$') AS UUID)::VARCHAR
           AS passenger_id,
       CASE WHEN passenger_gender IN ('M', 'MASCULINO') THEN 'M' WHEN passenger_gender IN ('F', 'FEMENINO') THEN 'F'
            WHEN passenger_gender IN ('X', 'NOBINARIO') THEN 'X' END AS passenger_gender,
       i.passenger_age, passenger_nationality, coalesce(sales_channel, 'DESCONOCIDO') AS sales_channel, payment_method,
       p.ticket_price, currency, p.ticket_price_usd_est, i.bags_total, i.bags_checked
FROM codes c JOIN integers i USING (file_pos) JOIN prices p USING (file_pos)
LEFT JOIN airlines a ON a.airline_code = c.airline_code AND upper(a.airline_name) = c.airline_name
