-- uses: sheet_files, sheet_date_axis
WITH dated AS (SELECT side, file_id, count(work_date) AS n FROM sheet_date_axis GROUP BY ALL)
SELECT file_id, side,
    CASE
        WHEN accepted IS NULL THEN 'no_rows'
        WHEN NOT has_header THEN 'no_header'
        WHEN body_rows = 0 THEN 'no_body'
        WHEN NOT accepted THEN if(side = 'primary', 'bad_hours', 'no_name_column')
        WHEN coalesce(n, 0) = 0 THEN 'no_dates'
        ELSE 'ok'
    END AS status,
    coalesce(body_rows, 0) AS body_rows,
    coalesce(n, 0)::INT AS dated_columns
FROM uploads LEFT JOIN sheet_files USING (side, file_id) LEFT JOIN dated USING (side, file_id)
