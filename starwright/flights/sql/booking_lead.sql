-- uses: facts
SELECT CASE WHEN days > 90 OR days < 0 THEN '05. Más de 90 días' WHEN days > 60 THEN '04. 61-90 días'
            WHEN days > 30 THEN '03. 31-60 días' WHEN days > 7 THEN '02. 8-30 días' ELSE '01. 0-7 días' END AS bucket,
       count(*) AS records, (200 * sum(minutes)::BIGINT + 1440 * records) // (2880 * records) * 0.01 AS avg_lead_days
FROM (SELECT departure_ts::DATE - booking_ts::DATE AS days, date_diff('minute', booking_ts, departure_ts) AS minutes
      FROM facts)
GROUP BY bucket
