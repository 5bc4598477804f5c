-- uses: body_cells, sheet_lines, sheet_files, sheet_date_axis
WITH bounds AS (
    SELECT side, file_id, min(col_no) AS leftmost, max(col_no) AS rightmost
    FROM sheet_date_axis
    WHERE work_date IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, row_no, col_no, person AS alias, work_date, cell,
    CASE
        WHEN work_date IS NOT NULL AND hours IS NULL THEN 'not_a_number'
        WHEN work_date IS NULL AND hours IS NOT NULL AND col_no > leftmost AND col_no < rightmost THEN 'no_date'
    END AS reason,
    number_without_unit::DOUBLE AS recoverable_hours
FROM body_cells
JOIN sheet_lines USING (side, file_id, row_no)
JOIN sheet_files USING (side, file_id)
JOIN bounds USING (side, file_id)
LEFT JOIN sheet_date_axis USING (side, file_id, col_no)
WHERE side = 'secondary' AND col_no <> alias_column AND reason IS NOT NULL
