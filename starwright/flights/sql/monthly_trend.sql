-- uses: date_dimension
SELECT anio, mes, nombre_mes, count(*) AS records,
       count(*) FILTER (status = 'ON_TIME') AS on_time, count(*) FILTER (status = 'DELAYED') AS delayed,
       count(*) FILTER (status = 'CANCELLED') AS cancelled, count(*) FILTER (status = 'DIVERTED') AS diverted,
       sum(ticket_price_usd_est) AS total_usd
FROM facts JOIN date_dimension ON fecha = departure_ts::DATE GROUP BY ALL
