-- One row per file row and column, trimmed of spaces, with its value under the type that the column's name calls for.
WITH cells AS (
    SELECT 'inventario_bodega' AS source, * FROM inventario_bodega
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL
    SELECT 'devoluciones', * FROM devoluciones
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL
    SELECT 'metas_ventas', * FROM metas_ventas
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL
    SELECT 'promociones', * FROM promociones
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
    UNION ALL
    SELECT 'proveedores_precios', * FROM proveedores_precios
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
)
SELECT source, file_pos, column_name, nullif(trim(raw, ' '), '') AS text,
       CASE WHEN column_name LIKE 'id%' THEN TRY_CAST(regexp_extract(text, '^[+-]?\d+$') AS BIGINT)::VARCHAR
            WHEN column_name = 'plazo_dias' THEN TRY_CAST(regexp_extract(text, '^[+-]?\d+$') AS INT)::VARCHAR
            WHEN column_name IN ('lote', 'motivo', 'nombre', 'proveedor') THEN text
            WHEN column_name SIMILAR TO 'stock.*|meta.*|cantidad|costo.*|porcentaje.*'
                THEN TRY_CAST(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(18, 4))::VARCHAR
            WHEN text NOT LIKE '0000%'
                THEN TRY_CAST(regexp_extract(text || if(column_name = 'periodo', '-01', ''),
                       '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
       END AS value,
       column_name IN ('fecha_corte', 'periodo', 'id_sucursal', 'lote', 'id_devolucion', 'id_promocion', 'id_proveedor',
                       'fecha_vigencia') OR column_name = 'id_producto' AND source <> 'devoluciones' AS in_key,
       list_position(['id_promocion', 'nombre', 'fecha_inicio', 'fecha_fin', 'id_categoria', 'porcentaje_descuento',
                      'id_proveedor', 'proveedor',
                      'fecha_corte', 'periodo', 'id_devolucion', 'fecha', 'id_sucursal', 'id_venta', 'id_producto',
                      'cantidad', 'motivo', 'stock_disponible', 'stock_minimo', 'stock_maximo', 'lote',
                      'fecha_vencimiento', 'meta_ventas', 'meta_unidades', 'costo_proveedor', 'plazo_dias',
                      'fecha_vigencia'], column_name) AS place
FROM cells
