-- uses: sheet_rows
SELECT side, file_id, min(file_id) OVER (PARTITION BY side, content) AS original_file_id, len(content) AS n_rows
FROM (
    SELECT side, file_id, list({'row': row_no, 'cells': cells} ORDER BY row_no) AS content
    FROM sheet_rows
    GROUP BY ALL
)
QUALIFY file_id <> original_file_id
