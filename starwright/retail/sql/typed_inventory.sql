-- uses: file_rows
SELECT v['fecha_corte']::DATE AS fecha_corte, v['id_sucursal']::BIGINT AS id_sucursal,
       v['id_producto']::BIGINT AS id_producto, v['lote'] AS lote,
       v['stock_disponible']::DECIMAL(18, 4) AS stock_disponible, v['stock_minimo']::DECIMAL(18, 4) AS stock_minimo,
       v['stock_maximo']::DECIMAL(18, 4) AS stock_maximo, v['fecha_vencimiento']::DATE AS fecha_vencimiento,
       file_pos, reason
FROM file_rows WHERE source = 'inventario_bodega' AND reason IS DISTINCT FROM 'bad_value'
