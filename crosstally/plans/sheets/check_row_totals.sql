-- uses: sheet_date_axis, sheet_files, body_cells, dated_cells
WITH total_columns AS (
    SELECT side, file_id, min(col_no) AS col_no
    FROM sheet_date_axis
    WHERE label = 'Total'
    GROUP BY ALL
),
sums AS (SELECT side, file_id, row_no, sum(hours) AS summed FROM dated_cells GROUP BY ALL)
SELECT side, file_id, row_no, hours::DOUBLE AS stated, coalesce(summed, 0)::DOUBLE AS computed,
    (hours - coalesce(summed, 0))::DOUBLE AS difference
FROM body_cells
JOIN total_columns USING (side, file_id, col_no)
JOIN sheet_files USING (side, file_id)
LEFT JOIN sums USING (side, file_id, row_no)
WHERE accepted AND abs(hours - coalesce(summed, 0)) >= 0.01
