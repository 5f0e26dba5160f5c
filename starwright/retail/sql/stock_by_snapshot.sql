-- uses: inventory_snapshot
SELECT fecha_corte, id_sucursal, nombre_sucursal, count(*) AS lots, sum(stock_disponible) AS stock,
       count(*) FILTER (dias_para_vencer < 0) AS expired_lots,
       coalesce(sum(stock_disponible) FILTER (dias_para_vencer < 0), 0) AS expired_stock
FROM inventory_snapshot GROUP BY ALL
