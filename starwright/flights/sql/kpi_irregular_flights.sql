-- uses: facts
SELECT airline_code, cabin_class, status, records, revenue_usd,
       (sum(records) OVER w)::BIGINT AS records_any_status,
       (sum(if(status = 'ON_TIME', records, 0)) OVER w)::BIGINT AS on_time,
       (sum(if(status = 'CANCELLED', records, 0)) OVER w)::BIGINT AS cancelled,
       on_time / records_any_status AS punctuality, cancelled / records_any_status AS cancellation,
       CASE WHEN 10 * on_time >= 8 * records_any_status THEN 'VERDE'
            WHEN 10 * on_time >= 7 * records_any_status THEN 'AMARILLO' ELSE 'ROJO' END AS light
FROM (SELECT airline_code, cabin_class, status, count(*) AS records, sum(ticket_price_usd_est) AS revenue_usd
      FROM facts WHERE year(departure_ts) = 2024 GROUP BY ALL)
WINDOW w AS (PARTITION BY airline_code, cabin_class)
QUALIFY status IN ('DELAYED', 'DIVERTED')
