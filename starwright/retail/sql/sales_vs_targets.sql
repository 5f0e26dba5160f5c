-- uses: monthly_sales, typed_targets
SELECT periodo, id_sucursal, coalesce(amount, 0) AS amount, coalesce(quantity, 0) AS quantity, meta_ventas,
       meta_unidades,
       coalesce(amount, 0)::DOUBLE / nullif(meta_ventas, 0) AS amount_attainment,
       coalesce(quantity, 0)::DOUBLE / nullif(meta_unidades, 0) AS unit_attainment
FROM (FROM monthly_sales WHERE periodo IS NOT NULL) FULL JOIN (FROM typed_targets WHERE reason IS NULL)
USING (periodo, id_sucursal)
