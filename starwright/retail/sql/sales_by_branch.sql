-- uses: monthly_sales
SELECT id_sucursal, nombre AS nombre_sucursal, sum(sale_count)::BIGINT AS sale_count,
       sum(line_count)::BIGINT AS line_count, sum(quantity)::BIGINT AS quantity, sum(amount) AS amount
FROM monthly_sales JOIN sucursal USING (id_sucursal) GROUP BY id_sucursal, nombre
