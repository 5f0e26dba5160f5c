SELECT d.*, v.* EXCLUDE (id_venta), sku, p.nombre AS nombre_producto, id_categoria, id_marca, unidad_medida
FROM venta_detalle d LEFT JOIN venta v USING (id_venta) LEFT JOIN producto p USING (id_producto)
