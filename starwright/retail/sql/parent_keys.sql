-- The keys of every table that others point to.
SELECT 'sucursal' AS parent, id_sucursal AS key_value FROM sucursal
UNION ALL SELECT 'producto', id_producto FROM producto
UNION ALL SELECT 'cliente', id_cliente FROM cliente
UNION ALL SELECT 'venta', id_venta FROM venta
