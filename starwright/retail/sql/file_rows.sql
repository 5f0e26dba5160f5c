-- uses: judged_rows
-- The rows of the three files that every warehouse needs.
SELECT * FROM judged_rows WHERE source IN ('inventario_bodega', 'devoluciones', 'metas_ventas')
