-- uses: facts
SELECT period, level_name, count(*) AS records, sum(ticket_price_usd_est) AS revenue_usd,
       count(DISTINCT passenger_id) AS passengers, avg(delay_min) AS avg_delay_min,
       avg((status = 'ON_TIME')::INT) AS punctuality, avg((status = 'CANCELLED')::INT) AS cancellation
FROM (SELECT *, strftime(departure_ts, '%Y-%m-%d') AS iso,
             unnest(['ALL', iso[:4], iso[:4] || '-Q' || quarter(departure_ts), iso[:7], iso]) AS period,
             unnest(['total', 'year', 'quarter', 'month', 'day']) AS level_name
      FROM facts)
GROUP BY period, level_name
