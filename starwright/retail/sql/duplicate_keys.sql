-- uses: typed_inventory
SELECT fecha_corte, id_sucursal, id_producto, lote, count(*) AS copies,
       count(DISTINCT (stock_disponible, stock_minimo, stock_maximo, fecha_vencimiento)) AS versions,
       min(file_pos) AS first_pos, max(file_pos) AS last_pos
FROM typed_inventory WHERE reason IS DISTINCT FROM 'null_key' GROUP BY ALL HAVING copies > 1
