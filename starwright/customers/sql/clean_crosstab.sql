-- uses: cleaned
SELECT grouping(categoria) = 1 AS is_total, coalesce(categoria, 'Total') AS categoria,
       count(*) FILTER (genero = 'Femenino') AS femenino, count(*) FILTER (genero = 'Masculino') AS masculino,
       count(*) FILTER (genero = 'No especificado') AS no_especificado, count(*) AS total
FROM cleaned WHERE id_cliente IS NOT NULL GROUP BY ROLLUP (cleaned.categoria)
