-- uses: facts
SELECT anio, airline AS airline_code, count(*) AS records, sum(ticket_price_usd_est) AS revenue_usd,
       revenue_usd::DOUBLE / records AS avg_ticket_usd, avg(delay_min) AS avg_delay_min,
       count(DISTINCT passenger_id) AS passengers,
       count(*) FILTER (status = 'ON_TIME') AS on_time, count(*) FILTER (status = 'CANCELLED') AS cancelled,
       on_time / records AS punctuality, cancelled / records AS cancellation, 0.8::DOUBLE AS target,
       punctuality - 0.8 AS deviation,
       CASE WHEN 10 * on_time >= 8 * records THEN 'VERDE' WHEN 10 * on_time >= 7 * records THEN 'AMARILLO'
            ELSE 'ROJO' END AS light,
       CASE light WHEN 'VERDE' THEN '#2E7D32' WHEN 'AMARILLO' THEN '#F9A825' ELSE '#C62828' END AS colour,
       ((20000 * on_time + records) // (2 * records) * 0.01) || ' % - ' || light AS kpi_label,
       avg(bags_total) AS avg_bags, avg(bags_checked) AS avg_checked_bags
FROM (SELECT *, year(departure_ts)::INT AS anio, unnest([airline_code, 'ALL']) AS airline FROM facts)
GROUP BY anio, airline
