-- uses: sheet_cells, sheet_files
WITH labels AS (
    SELECT side, file_id, col_no,
        regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS label,
        CASE
            WHEN regexp_full_match(label, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_strptime(label[:10], '%Y-%m-%d')
            WHEN regexp_full_match(label, '\d\d?/\d\d?/\d{4}') THEN try_strptime(label, '%m/%d/%Y')
            WHEN regexp_full_match(label, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(label, '%d-%b-%Y')
            WHEN regexp_full_match(label, '\d\d?-[A-Za-z]{3}') AND side = 'secondary'
                THEN try_strptime(label || '-2024', '%d-%b-%Y')
        END::DATE AS work_date
    FROM sheet_cells JOIN sheet_files USING (side, file_id)
    WHERE in_header AND if(side = 'primary', col_no >= 6, col_no IS DISTINCT FROM alias_column)
)
SELECT *, count(work_date) OVER (PARTITION BY side, file_id, work_date ORDER BY col_no) > 1 AS is_repeat
FROM labels
