-- The rows of both sides.
SELECT 'primary' AS side, *, row_no = 20 AS in_header, row_no >= 22 AS in_body FROM primary_rows
UNION ALL
SELECT 'secondary', *, row_no = 1, row_no >= 2 FROM secondary_rows
