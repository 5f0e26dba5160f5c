-- uses: sale_fact, inventory_snapshot, returns_enriched, parent_keys
WITH uses AS (
    SELECT 'venta_detalle' AS child, unnest(['producto', 'cliente', 'sucursal']) AS parent,
           unnest([id_producto, id_cliente, id_sucursal]) AS key_value
    FROM sale_fact
    UNION ALL
    SELECT 'inventario_bodega', unnest(['producto', 'sucursal']), unnest([id_producto, id_sucursal])
    FROM inventory_snapshot
    UNION ALL
    SELECT 'devoluciones', unnest(['venta', 'producto']), unnest([id_venta, id_producto]) FROM returns_enriched
)
SELECT child, parent, key_value, count(*) AS orphan_rows
FROM uses ANTI JOIN parent_keys USING (parent, key_value) GROUP BY ALL
