-- uses: judged_rows
WITH staged AS (
    SELECT v['id_promocion']::BIGINT AS id_promocion, v['nombre'] AS nombre, v['fecha_inicio']::DATE AS fecha_inicio,
           v['fecha_fin']::DATE AS fecha_fin, v['id_categoria']::BIGINT AS id_categoria,
           v['porcentaje_descuento']::DECIMAL(18, 4) AS porcentaje_descuento
    FROM judged_rows WHERE source = 'promociones' AND reason IS NULL
)
SELECT a.*, count(b.id_promocion) AS overlap_count
FROM staged a LEFT JOIN staged b
  ON a.id_categoria = b.id_categoria AND a.id_promocion <> b.id_promocion
 AND a.fecha_inicio <= a.fecha_fin AND b.fecha_inicio <= b.fecha_fin
 AND a.fecha_inicio <= b.fecha_fin AND b.fecha_inicio <= a.fecha_fin
GROUP BY ALL
