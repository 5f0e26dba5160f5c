-- uses: typed_inventory, promotions
-- Subtotals are rounded in whole millionths, since DuckDB rounds half to even only in floating point.
WITH exact AS (
    SELECT subtotal * 100 AS recorded,
           cantidad * (precio_unitario * 100)::HUGEINT * (10000 - (descuento * 10000)::HUGEINT) AS millionths,
           abs(millionths) // 10000 AS cents, abs(millionths) % 10000 AS rest
    FROM venta_detalle
), lots AS (
    SELECT *, max(fecha_corte) OVER () AS last_snapshot FROM typed_inventory WHERE reason IS NULL
)
SELECT 'subtotal_half_even' AS finding, count(*) AS checked,
       count(*) FILTER (recorded <> sign(millionths) * (cents + (rest + cents % 2 > 5000)::INT)) AS found
FROM exact
UNION ALL
SELECT 'subtotal_half_up', count(*), count(*) FILTER (recorded <> sign(millionths) * (cents + (rest >= 5000)::INT))
FROM exact
UNION ALL SELECT 'stock_above_maximum', count(*), count(*) FILTER (stock_disponible > stock_maximo) FROM lots
UNION ALL SELECT 'expired_at_own_snapshot', count(*), count(*) FILTER (fecha_vencimiento < fecha_corte) FROM lots
UNION ALL SELECT 'expired_at_last_snapshot', count(*), count(*) FILTER (fecha_vencimiento < last_snapshot) FROM lots
UNION ALL SELECT 'promotion_overlaps', count(*), (coalesce(sum(overlap_count), 0) // 2)::BIGINT FROM promotions
