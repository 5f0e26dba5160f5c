-- uses: facts
WITH of_year AS (
    SELECT * FROM facts WHERE year(departure_ts) = 2024
), members AS (
    SELECT visual, member, count(record_id) AS records, sum(ticket_price_usd_est) AS revenue_usd,
           avg(delay_min) AS avg_delay_min, count(*) FILTER (status = 'ON_TIME') AS on_time,
           count(*) FILTER (status = 'CANCELLED') AS cancelled
    FROM (
        SELECT *, unnest(['cards', 'month', 'airline', 'status', 'destination']) AS visual,
               unnest(['ALL', strftime(departure_ts, '%Y-%m'), airline_code, status, destination_airport]) AS member
        FROM of_year UNION ALL BY NAME SELECT 'cards' AS visual, 'ALL' AS member
    ) GROUP BY visual, member
), rated AS (
    SELECT *, greatest(sum(records) OVER peers, 1) AS base, sum(on_time) OVER peers AS punctual,
           sum(cancelled) OVER peers AS called_off
    FROM members WINDOW peers AS (PARTITION BY visual, if(visual = 'status', '', member))
    QUALIFY visual <> 'destination' OR row_number() OVER (PARTITION BY visual ORDER BY records DESC, member) <= 5
)
SELECT visual, member, records, revenue_usd, avg_delay_min, punctual / base AS punctuality,
       called_off / base AS cancellation, 0.8::DOUBLE AS target,
       (((20000 * punctual + base) // (2 * base))::BIGINT * 0.01) || ' % - '
           || CASE WHEN 10 * punctual >= 8 * base THEN 'VERDE' WHEN 10 * punctual >= 7 * base THEN 'AMARILLO'
                   ELSE 'ROJO' END AS kpi_label
FROM rated
