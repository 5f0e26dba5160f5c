-- uses: stripped
WITH texts AS (
    SELECT file_pos, column_name, upper(regexp_replace(value, ' +', ' ', 'g')) AS value
    FROM (UNPIVOT stripped ON COLUMNS('_datetime$') INTO NAME column_name VALUE value)
    WHERE regexp_full_match(value, '\d\d?/\d\d?/\d{4} +\d\d?:\d\d?|\d\d?-\d\d?-\d{4} +\d\d?:\d\d? +[AaPp][Mm]')
      AND NOT regexp_matches(value, '0000| 24:')
), attempts AS (
    SELECT file_pos, column_name, unnest([0, 1, 0]) AS preference,
           unnest([try_strptime(value, '%d/%m/%Y %H:%M'), try_strptime(value, '%m/%d/%Y %H:%M'),
                   try_strptime(value, '%m-%d-%Y %I:%M %p')]) AS reading
    FROM texts
)
SELECT file_pos, column_name, min(preference) AS preference, reading
FROM attempts WHERE reading IS NOT NULL GROUP BY file_pos, column_name, reading
