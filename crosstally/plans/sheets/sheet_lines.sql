-- Body rows of all files. The person is the email in primary and the alias in secondary.
-- uses: sheet_rows, sheet_files, missing_tokens
WITH written AS (
    SELECT *,
        cells[if(side = 'primary', 5, alias_column)] AS identity,
        cells[if(side = 'primary', 4, alias_column)] AS name
    FROM sheet_rows JOIN sheet_files USING (side, file_id)
    WHERE in_body
)
SELECT side, file_id, row_no, unit_id, accepted, [file_id, row_no] AS place,
    CASE WHEN identity NOT IN (FROM missing_tokens) THEN identity END AS person,
    CASE WHEN name NOT IN (FROM missing_tokens) THEN name END AS written_name
FROM written
