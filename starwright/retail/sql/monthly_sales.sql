-- uses: sale_fact
SELECT make_date(year(fecha), month(fecha), 1) AS periodo, id_sucursal, count(*) AS line_count,
       count(DISTINCT id_venta) AS sale_count, sum(cantidad)::BIGINT AS quantity, sum(subtotal) AS amount
FROM sale_fact GROUP BY ALL
