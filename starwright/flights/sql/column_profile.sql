-- uses: cells, stripped
SELECT column_name, count(*) AS total_rows, count(*) FILTER (blank) AS blanks,
       count(*) FILTER (blank AND upper(status) = 'CANCELLED') AS blanks_cancelled,
       blanks - blanks_cancelled AS blanks_other,
       count(DISTINCT value) FILTER (NOT blank) AS distinct_values,
       count(*) FILTER (value <> upper(value)) AS not_upper, count(*) FILTER (value LIKE '%,%') AS with_comma
FROM cells JOIN stripped USING (file_pos) GROUP BY column_name
