-- Body cells with their number, read without the unit and read as their side does.
-- uses: sheet_cells
WITH stripped AS (
    SELECT *, regexp_replace(replace(cell, ' H', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS digits
    FROM sheet_cells
    WHERE in_body
)
SELECT side, file_id, row_no, col_no, cell,
    CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(digits AS DECIMAL(18, 6))
    END AS number_without_unit,
    CASE WHEN side = 'primary' OR NOT contains(cell, ' H') THEN number_without_unit END AS hours
FROM stripped
