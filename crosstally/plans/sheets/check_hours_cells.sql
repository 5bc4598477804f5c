-- uses: body_cells
SELECT file_id, row_no, col_no, email, cell
FROM body_cells
LEFT JOIN (SELECT side, file_id, row_no, cell AS email FROM body_cells WHERE col_no = 5) USING (side, file_id, row_no)
WHERE side = 'primary' AND col_no >= 6 AND hours IS NULL
