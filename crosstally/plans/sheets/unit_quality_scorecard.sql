-- uses: sheet_rows, sheet_files, sheet_lines, mapping_lines
WITH counted AS (
    SELECT side, file_id, row_no, person,
        EXISTS (FROM mapping_lines WHERE person = if(side = 'primary', email, alias)) AS is_mapped
    FROM sheet_lines
    WHERE accepted AND written_name IS DISTINCT FROM 'Total'
)
SELECT side, unit_id,
    count(DISTINCT file_id) AS n_files,
    count(DISTINCT file_id) FILTER (NOT accepted) AS rejected_files,
    count(is_mapped) AS body_rows,
    count(is_mapped) FILTER (person IS NULL) AS anonymous_rows,
    count(person) FILTER (NOT is_mapped) AS unmapped_rows,
    count(DISTINCT person) AS n_identities
FROM sheet_rows JOIN sheet_files USING (side, file_id) LEFT JOIN counted USING (side, file_id, row_no)
GROUP BY ALL
