-- uses: file_rows
SELECT source, file_pos, reason, column_name FROM file_rows WHERE reason IS NOT NULL
