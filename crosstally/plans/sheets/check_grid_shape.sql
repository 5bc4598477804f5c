-- uses: sheet_cells
WITH widths AS (
    SELECT side, file_id, greatest(max(col_no) FILTER (in_header), if(side = 'primary', 5, 0)) AS header_width
    FROM sheet_cells
    GROUP BY side, file_id
)
SELECT side, file_id, row_no, header_width, max(col_no) AS row_width, count(*)::INT AS extra_cells
FROM sheet_cells JOIN widths USING (side, file_id)
WHERE in_body AND col_no > header_width
GROUP BY ALL
