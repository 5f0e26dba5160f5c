-- uses: standardized
WITH kept AS (
    SELECT * REPLACE (gasto_q::DECIMAL(24, 8) AS gasto_q)
    FROM standardized QUALIFY file_pos = min(file_pos) OVER (PARTITION BY id_cliente)
), by_category AS (
    SELECT * REPLACE (coalesce(gasto_q, (quantile_disc(gasto_q, 0.5) OVER w
           - quantile_disc(-gasto_q, 0.5) OVER w) * 0.5)
                      AS gasto_q)
    FROM kept WINDOW w AS (PARTITION BY categoria)
), overall AS (
    SELECT *, 100 * coalesce(gasto_q, (quantile_disc(gasto_q, 0.5) OVER ()
           - quantile_disc(-gasto_q, 0.5) OVER ()) * 0.5)
              AS cents
    FROM by_category
)
SELECT file_pos, id_cliente, nombre, genero,
       coalesce(fecha_registro, (SELECT fecha_registro FROM kept WHERE fecha_registro IS NOT NULL
                                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS fecha_registro,
       (if(abs(cents) % 2 = 0.5, trunc(cents), round(cents))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS gasto_q,
       ciudad, categoria
FROM overall
