-- Every email, name and alias in folded form, and also folded after turning it around at its first comma.
-- uses: sheet_lines, mapping_lines
WITH texts AS (
    SELECT unnest([person, written_name]) AS written FROM sheet_lines
    UNION
    SELECT unnest([email, alias]) FROM mapping_lines
),
forms AS (
    SELECT written, instr(written, ',') AS comma, [
        trim(regexp_replace(lower(nfc_normalize(form)), '[\t-\r\x85\pZ]+', ' ', 'g'))
        FOR form IN [written, if(comma > 0, substr(written, comma + 1) || ' ' || left(written, comma - 1), written)]
    ] AS pair
    FROM texts
)
SELECT written, pair[1] AS folded, pair[2] AS turned FROM forms
