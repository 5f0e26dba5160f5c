-- uses: typed_inventory
SELECT i.* EXCLUDE (file_pos, reason), sku, p.nombre AS nombre_producto, s.nombre AS nombre_sucursal,
       fecha_vencimiento < fecha_corte AS es_vencido_en_corte,
       (fecha_vencimiento - fecha_corte)::INT AS dias_para_vencer
FROM typed_inventory i LEFT JOIN producto p USING (id_producto) LEFT JOIN sucursal s USING (id_sucursal)
WHERE reason IS NULL
