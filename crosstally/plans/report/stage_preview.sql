-- uses: normalize_primary, normalize_secondary
SELECT stage, (row_number() OVER report_order)::INT AS line_no, email, work_date, project, full_name, hours
FROM (
    SELECT 'primary' AS stage, * FROM normalize_primary
    UNION ALL BY NAME
    SELECT 'secondary' AS stage, * FROM normalize_secondary
)
WINDOW report_order AS (
    PARTITION BY stage ORDER BY email NULLS LAST, work_date, project NULLS LAST, full_name NULLS LAST, hours
)
QUALIFY line_no <= 30
