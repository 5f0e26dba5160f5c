-- uses: parent_keys
-- The report of a raw load without its load id, which is new every time.
WITH keys AS (
    SELECT parent AS source, false AS is_file, [key_value::VARCHAR] AS key FROM parent_keys
    UNION ALL SELECT 'venta_detalle', false, [id_detalle::VARCHAR] FROM venta_detalle
    UNION ALL SELECT 'inventario_bodega', true, [fecha_corte, id_sucursal, id_producto, lote] FROM inventario_bodega
    UNION ALL SELECT 'devoluciones', true, [id_devolucion] FROM devoluciones
    UNION ALL SELECT 'metas_ventas', true, [periodo, id_sucursal] FROM metas_ventas
)
SELECT source, if(is_file, 'csv_', 'oltp_') || source AS raw_table, count(*) AS source_rows, count(*) AS loaded_rows,
       count(*) - count(DISTINCT [coalesce(part, '') FOR part IN key]) AS repeated_keys,
       if(is_file, count(*) + 1, NULL) AS last_row_number
FROM keys GROUP BY source, is_file
