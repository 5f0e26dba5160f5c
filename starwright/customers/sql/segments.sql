-- uses: cleaned
SELECT dimension, member, count(*) AS customers, avg(gasto_q)::DOUBLE AS avg_spend,
       row_number() OVER (PARTITION BY dimension ORDER BY avg(gasto_q) DESC NULLS LAST, member)::INT AS spend_place
FROM (UNPIVOT cleaned ON categoria, ciudad, genero INTO NAME dimension VALUE member)
GROUP BY dimension, member
