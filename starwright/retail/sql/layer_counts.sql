-- uses: key_tests, model_sizes
WITH sources AS (
    SELECT 'sucursal' AS source, count(*) AS n, 'dim_sucursal' AS model FROM sucursal
    UNION ALL SELECT 'producto', count(*), 'dim_producto' FROM producto
    UNION ALL SELECT 'cliente', count(*), 'dim_cliente' FROM cliente
    UNION ALL SELECT 'venta', count(*), NULL FROM venta
    UNION ALL SELECT 'venta_detalle', count(*), 'fct_ventas_detalle' FROM venta_detalle
    UNION ALL SELECT 'inventario_bodega', count(*), 'int_inventario_snapshot' FROM inventario_bodega
    UNION ALL SELECT 'devoluciones', count(*), 'int_devoluciones_enriquecida' FROM devoluciones
    UNION ALL SELECT 'metas_ventas', count(*), NULL FROM metas_ventas
)
SELECT source, n AS source_rows, n AS raw_rows, coalesce(refused, 0) AS rejected_rows, n - rejected_rows AS staged_rows,
       model, row_count AS model_rows, failed_tests
FROM sources
LEFT JOIN model_sizes USING (model)
LEFT JOIN (SELECT source, count(reason) AS refused FROM file_rows GROUP BY source) USING (source)
JOIN (SELECT source, count(*) FILTER (NOT passed) AS failed_tests FROM key_tests GROUP BY source) USING (source)
