-- One row per body row and dated column of all files. Hours are null where the cell has no number.
-- uses: sheet_lines, sheet_date_axis, body_cells
SELECT sheet_lines.*, col_no, work_date, cell, hours
FROM sheet_lines
JOIN sheet_date_axis USING (side, file_id)
LEFT JOIN body_cells USING (side, file_id, row_no, col_no)
WHERE work_date IS NOT NULL
