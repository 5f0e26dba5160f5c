-- uses: file_rows
SELECT v['periodo']::DATE AS periodo, v['id_sucursal']::BIGINT AS id_sucursal,
       v['meta_ventas']::DECIMAL(18, 4) AS meta_ventas, v['meta_unidades']::DECIMAL(18, 4) AS meta_unidades, reason
FROM file_rows WHERE source = 'metas_ventas' AND reason IS DISTINCT FROM 'bad_value'
