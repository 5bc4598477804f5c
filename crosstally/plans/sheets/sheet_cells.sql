-- Every cell that is not missing.
-- uses: sheet_rows, missing_tokens
SELECT *
FROM (
    SELECT side, file_id, row_no, in_header, in_body,
        generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS cell
    FROM sheet_rows
)
WHERE cell NOT IN (FROM missing_tokens)
