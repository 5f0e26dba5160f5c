-- One row per record and text column.
SELECT file_pos, column_name, value, NOT regexp_matches(coalesce(value, ''), '[^\pZ\t-\r\x{85}]') AS blank
FROM flight_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_pos))))
