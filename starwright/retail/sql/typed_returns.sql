-- uses: file_rows
SELECT v['id_devolucion']::BIGINT AS id_devolucion, v['fecha']::DATE AS fecha, v['id_venta']::BIGINT AS id_venta,
       v['id_producto']::BIGINT AS id_producto, v['cantidad']::DECIMAL(18, 4) AS cantidad, v['motivo'] AS motivo, reason
FROM file_rows WHERE source = 'devoluciones' AND reason IS DISTINCT FROM 'bad_value'
