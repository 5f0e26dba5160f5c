-- Every value without surrounding Unicode white space, and blanks as null.
SELECT file_pos,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (file_pos)), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '')
FROM flight_records
