-- uses: cleaned
WITH both_sides AS (
    SELECT 'before' AS side, id_cliente, nullif(COLUMNS(* EXCLUDE (file_pos, id_cliente)), '') FROM dirty_customers
    UNION ALL
    SELECT 'after', id_cliente, nombre, genero, fecha_registro::VARCHAR, gasto_q::VARCHAR, ciudad, categoria
    FROM cleaned
), measures AS (
    SELECT side, count(*) AS "rows",
           count(*) - count(DISTINCT (id_cliente, nombre, genero, fecha_registro, gasto_q, ciudad, categoria))
               AS full_duplicates,
           count(*) - count(DISTINCT [id_cliente]) AS repeated_ids,
           7 * count(*) - count(id_cliente) - count(nombre) - count(genero) - count(fecha_registro) - count(gasto_q)
               - count(ciudad) - count(categoria) AS empty_cells,
           count(DISTINCT [categoria]) AS categories, count(DISTINCT [genero]) AS genders
    FROM both_sides GROUP BY side
)
SELECT measure || '_' || side AS indicator, amount
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (side)) INTO NAME measure VALUE amount)
UNION ALL
SELECT 'rows_removed', sum(if(side = 'before', "rows", -"rows"))::BIGINT FROM measures
