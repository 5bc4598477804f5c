-- The dated numbers of secondary lines.
-- uses: dated_cells
SELECT file_id, row_no, col_no, person AS alias, work_date, hours
FROM dated_cells
WHERE side = 'secondary' AND hours IS NOT NULL
