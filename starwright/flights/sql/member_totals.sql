-- uses: facts
-- The common measures for every value of every descriptive column.
WITH described AS (
    SELECT *, status AS state, origin_airport AS origin, destination_airport AS destination,
           origin_airport || ' -> ' || destination_airport AS route, passenger_gender AS gender,
           coalesce(passenger_nationality, 'DESCONOCIDA') AS nationality,
           CASE WHEN passenger_age > 60 THEN '06. MAYOR DE 60' WHEN passenger_age > 45 THEN '05. 46-60'
                WHEN passenger_age > 35 THEN '04. 36-45' WHEN passenger_age > 25 THEN '03. 26-35'
                WHEN passenger_age > 17 THEN '02. 18-25' WHEN passenger_age >= 0 THEN '01. MENOR DE 18'
                ELSE '00. DESCONOCIDA' END AS age,
           count(*) OVER () AS all_facts
    FROM facts
)
SELECT dimension, member, count(*) AS records, count(*) FILTER (state = 'CANCELLED') AS cancelled,
       (20000 * records + all_facts) // (2 * all_facts) * 0.01 AS pct,
       sum(ticket_price_usd_est) AS total_usd, ((200 * total_usd)::BIGINT + records) // (2 * records) * 0.01 AS avg_usd,
       sum(ticket_price) AS total_original,
       ((200 * total_original)::BIGINT + records) // (2 * records) * 0.01 AS avg_original,
       (200 * sum(duration_min)::BIGINT + count(duration_min)) // (2 * count(duration_min)) * 0.01 AS avg_duration_min
FROM (UNPIVOT described ON status, airline_code, sales_channel, payment_method, cabin_class, currency, aircraft_type,
                           origin, destination, route, gender, nationality, age INTO NAME dimension VALUE member)
GROUP BY dimension, member, all_facts
