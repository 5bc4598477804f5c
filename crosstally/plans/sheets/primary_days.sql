-- The dated cells of primary lines with an email and a name, blanks as 0.
-- uses: dated_cells
SELECT file_id, col_no, place, person AS email, written_name AS full_name, work_date, coalesce(hours, 0) AS hours
FROM dated_cells
WHERE side = 'primary' AND person IS NOT NULL AND written_name IS NOT NULL
