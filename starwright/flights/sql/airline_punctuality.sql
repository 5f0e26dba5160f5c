-- uses: facts
SELECT airline_code, airline_name, count(*) AS records,
       count(*) FILTER (status = 'ON_TIME') AS on_time, count(late) AS delayed,
       count(*) FILTER (status = 'CANCELLED') AS cancelled, count(*) FILTER (status = 'DIVERTED') AS diverted,
       (20000 * on_time + records) // (2 * records) * 0.01 AS punctuality_pct,
       (20000 * cancelled + records) // (2 * records) * 0.01 AS cancellation_pct,
       (200 * sum(late)::BIGINT + delayed) // (2 * delayed) * 0.01 AS avg_delay_min,
       min(late) AS min_delay_min, max(late) AS max_delay_min
FROM (SELECT *, if(status = 'DELAYED', delay_min, NULL) AS late FROM facts)
GROUP BY airline_code, airline_name
