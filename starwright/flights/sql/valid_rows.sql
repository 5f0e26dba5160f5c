-- uses: rule_violations
SELECT * FROM conformed JOIN resolved_times USING (file_pos) ANTI JOIN rule_violations USING (file_pos)
