SELECT id_producto, sku, nombre, sum(cantidad)::BIGINT AS quantity, count(*) AS line_count
FROM venta_detalle JOIN producto USING (id_producto) GROUP BY ALL
