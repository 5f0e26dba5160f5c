-- uses: typed_returns
SELECT r.* EXCLUDE (reason), v.fecha AS fecha_venta, v.* EXCLUDE (id_venta, fecha),
       sku, p.nombre AS nombre_producto, id_categoria, id_marca, unidad_medida
FROM typed_returns r LEFT JOIN venta v USING (id_venta) LEFT JOIN producto p USING (id_producto)
WHERE reason IS NULL
