-- uses: dated_cells
SELECT file_id, row_no, col_no, person AS email, written_name AS full_name, work_date,
    coalesce(hours, 0)::DOUBLE AS hours
FROM dated_cells
WHERE side = 'primary' AND person IS NOT NULL
