-- uses: calendar
SELECT count(*) AS line_count, count(DISTINCT id_detalle) AS distinct_lines, count(*) FILTER (b) AS with_branch,
       count(*) FILTER (p) AS with_product, count(*) FILTER (c) AS with_customer, count(*) FILTER (d) AS with_date,
       count(*) FILTER (b AND p AND c AND d) AS with_all
FROM (SELECT id_detalle, id_sucursal IN (SELECT id_sucursal FROM sucursal) AS b,
             id_producto IN (SELECT id_producto FROM producto) AS p,
             id_cliente IN (SELECT id_cliente FROM cliente) AS c, fecha IN (SELECT fecha FROM calendar) AS d
      FROM sale_fact)
