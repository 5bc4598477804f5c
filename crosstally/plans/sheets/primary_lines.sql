-- Body rows of accepted primary files that have an email.
-- uses: sheet_lines
SELECT file_id, row_no, place, person AS email, written_name AS full_name
FROM sheet_lines
WHERE side = 'primary' AND accepted AND person IS NOT NULL
