-- uses: cells, readings
SELECT column_name, count(*) FILTER (n = 0) AS no_reading, count(*) FILTER (n = 1) AS one_reading,
       count(*) FILTER (n = 2) AS ambiguous
FROM (SELECT column_name, count(reading) AS n
      FROM cells LEFT JOIN readings USING (file_pos, column_name)
      WHERE column_name LIKE '%datetime' GROUP BY file_pos, column_name)
GROUP BY column_name
