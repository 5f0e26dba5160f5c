-- uses: calendar, inventory_snapshot, returns_enriched
SELECT model, if(model LIKE 'int%', 'intermediate', 'marts') AS layer, grain, row_count, distinct_keys
FROM (
    SELECT 'dim_sucursal' AS model, 'id_sucursal' AS grain, count(*) AS row_count,
           count(DISTINCT id_sucursal) AS distinct_keys
    FROM sucursal
    UNION ALL SELECT 'dim_cliente', 'id_cliente', count(*), count(DISTINCT id_cliente) FROM cliente
    UNION ALL SELECT 'dim_producto', 'id_producto', count(*), count(DISTINCT id_producto) FROM producto
    UNION ALL SELECT 'dim_fecha', 'fecha', count(*), count(DISTINCT fecha) FROM calendar
    UNION ALL SELECT unnest(['fct_ventas_detalle', 'int_venta_detalle_enriquecida']), 'id_detalle', count(*),
                     count(DISTINCT id_detalle) FROM sale_fact
    UNION ALL SELECT 'int_inventario_snapshot', 'fecha_corte,id_sucursal,id_producto,lote', count(*),
                     count(DISTINCT (fecha_corte, id_sucursal, id_producto, lote)) FROM inventory_snapshot
    UNION ALL SELECT 'int_devoluciones_enriquecida', 'id_devolucion', count(*), count(DISTINCT id_devolucion)
              FROM returns_enriched
    UNION ALL SELECT 'int_ventas_mensuales_sucursal', 'periodo,id_sucursal', count(*),
                     count(DISTINCT (periodo, id_sucursal)) FROM monthly_sales
)
