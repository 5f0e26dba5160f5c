-- Text stripped of Unicode white space, with inner runs as one space and blanks as null.
SELECT file_pos, id_cliente,
       nullif(trim(regexp_replace(COLUMNS(* EXCLUDE (file_pos, id_cliente)), '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' '), '')
FROM dirty_customers
