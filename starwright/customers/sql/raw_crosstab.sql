WITH stripped AS (
    SELECT file_pos, field, value, regexp_replace(value, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS core
    FROM (SELECT file_pos, unnest(['categoria', 'genero']) AS field, unnest([categoria, genero]) AS value
          FROM dirty_customers WHERE id_cliente IS NOT NULL)
), labelled AS (
    SELECT file_pos, field,
           CASE WHEN coalesce(value, '') = '' THEN '<VACÍO>' WHEN core = '' THEN '<ESPACIO EN BLANCO>'
                WHEN core <> value THEN core || ' [con espacios]' ELSE value END AS label
    FROM stripped
), pairs AS (
    SELECT max(label) FILTER (field = 'categoria') AS c, max(label) FILTER (field = 'genero') AS g, 1 AS n
    FROM labelled GROUP BY file_pos
), grid AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT c, unnest((SELECT list(DISTINCT g) FROM pairs)), 0 FROM (SELECT DISTINCT c FROM pairs)
)
SELECT ['cell', 'category_total', 'gender_total', 'grand_total'][grouping(c, g) + 1] AS cell_kind,
       coalesce(c, 'Total') AS categoria, coalesce(g, 'Total') AS genero, coalesce(sum(n), 0)::BIGINT AS customers
FROM grid GROUP BY CUBE (c, g)
