-- uses: facts
SELECT bags_total, count(*) AS records,
       (200 * sum(bags_checked)::BIGINT + records) // (2 * records) * 0.01 AS avg_checked
FROM facts GROUP BY bags_total
