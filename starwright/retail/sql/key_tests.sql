-- uses: typed_inventory, typed_returns, typed_targets, parent_keys
WITH keys AS (
    SELECT source, 'key' AS subject, key FROM file_rows WHERE reason IS DISTINCT FROM 'bad_value'
    UNION ALL SELECT parent, 'key', [key_value::VARCHAR] FROM parent_keys
    UNION ALL SELECT 'venta_detalle', 'key', [id_detalle::VARCHAR] FROM venta_detalle
    UNION ALL SELECT 'producto', 'sku', [sku] FROM producto
), copies AS (
    SELECT source, subject, list_count(key) = len(key) AS complete, count(*) AS n
    FROM keys GROUP BY source, subject, key
), pointers AS (
    SELECT 'venta' AS source, unnest(['cliente', 'sucursal']) AS parent, unnest([id_cliente, id_sucursal]) AS id
    FROM venta
    UNION ALL SELECT 'venta_detalle', unnest(['venta', 'producto']), unnest([id_venta, id_producto]) FROM venta_detalle
    UNION ALL SELECT 'devoluciones', unnest(['venta', 'producto']), unnest([id_venta, id_producto]) FROM typed_returns
    UNION ALL
    SELECT 'inventario_bodega', unnest(['sucursal', 'producto']), unnest([id_sucursal, id_producto])
    FROM typed_inventory
    UNION ALL SELECT 'metas_ventas', 'sucursal', id_sucursal FROM typed_targets
)
SELECT *, failures = 0 AS passed FROM (
    SELECT source, 'not_null' AS test_name, subject, sum(if(complete, 0, n))::BIGINT AS failures
    FROM copies GROUP BY ALL
    UNION ALL
    SELECT source, 'unique', subject, count(*) FILTER (complete AND n > 1) FROM copies GROUP BY ALL
    UNION ALL
    SELECT source, 'relationships', 'id_' || p.parent, count(id) - count(key_value)
    FROM pointers p LEFT JOIN parent_keys k ON k.parent = p.parent AND key_value = id GROUP BY ALL
    UNION ALL
    SELECT 'metas_ventas', 'format', 'periodo', count(*) FILTER (text NOT SIMILAR TO '\d{4}-(0[1-9]|1[012])')
    FROM file_cells WHERE column_name = 'periodo'
)
