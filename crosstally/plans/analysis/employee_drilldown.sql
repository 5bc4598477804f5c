-- uses: dated_cells, mapping_lines
SELECT side, file_id, row_no, col_no, written_name, work_date, cell, hours::DOUBLE AS hours
FROM dated_cells
WHERE hours <> 0 AND CASE side
    WHEN 'primary' THEN person = 'agency.pool@staff.example'
    ELSE EXISTS (FROM mapping_lines WHERE email = 'agency.pool@staff.example' AND alias IS NOT DISTINCT FROM person)
END
