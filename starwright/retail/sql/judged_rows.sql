-- uses: file_cells
-- One row per file row: its typed values by column name, and why staging refuses it, if it does.
WITH judged AS (
    SELECT source, file_pos, map(list(column_name), list(value)) AS v,
           list(value ORDER BY place) FILTER (in_key) AS key,
           arg_min(column_name, place) FILTER (text IS NOT NULL AND value IS NULL) AS bad_value,
           arg_min(column_name, place) FILTER (in_key AND value IS NULL) AS null_key
    FROM file_cells GROUP BY source, file_pos
)
SELECT source, file_pos, v, key, coalesce(bad_value, null_key) AS column_name,
       CASE WHEN bad_value IS NOT NULL THEN 'bad_value' WHEN null_key IS NOT NULL THEN 'null_key'
            WHEN file_pos > min(file_pos) OVER (PARTITION BY source, key, bad_value) THEN 'duplicate_key' END AS reason
FROM judged
