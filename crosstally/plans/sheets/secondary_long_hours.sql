-- uses: secondary_days, mapping_lines
SELECT file_id, row_no, col_no, alias, work_date, hours::DOUBLE AS hours,
    EXISTS (FROM mapping_lines m WHERE m.alias IS NOT DISTINCT FROM s.alias) AS is_known
FROM secondary_days s
