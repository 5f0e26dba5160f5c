SELECT a.id_sucursal, a.fecha, b.fecha AS next_fecha, (b.fecha - a.fecha - 1)::INT AS missing_days
FROM (SELECT DISTINCT id_sucursal, fecha FROM venta) a
ASOF JOIN venta b ON a.id_sucursal = b.id_sucursal AND a.fecha < b.fecha
WHERE missing_days > 0
