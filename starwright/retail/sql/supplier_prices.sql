-- uses: judged_rows
SELECT v['id_proveedor']::BIGINT AS id_proveedor, v['proveedor'] AS proveedor, v['id_producto']::BIGINT AS id_producto,
       v['costo_proveedor']::DECIMAL(18, 4) AS costo_proveedor, v['plazo_dias']::INT AS plazo_dias,
       v['fecha_vigencia']::DATE AS fecha_vigencia, 1 + row_number() OVER (ORDER BY file_pos) AS source_row
FROM judged_rows WHERE source = 'proveedores_precios' QUALIFY reason IS NULL
