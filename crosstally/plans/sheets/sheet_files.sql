-- Every file, and whether it is accepted.
-- uses: sheet_rows, check_hours_cells
SELECT side, file_id,
    bool_or(in_header) AS has_header,
    count(*) FILTER (in_body) AS body_rows,
    max(list_position(cells, 'Name')) FILTER (in_header AND side = 'secondary') AS alias_column,
    CASE side
        WHEN 'primary' THEN file_id NOT IN (SELECT file_id FROM check_hours_cells)
        ELSE alias_column IS NOT NULL
    END AS accepted
FROM sheet_rows
GROUP BY side, file_id
