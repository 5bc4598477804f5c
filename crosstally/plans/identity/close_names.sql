-- Every unmapped alias with every name within two edits. DuckDB counts edits of bytes, so each pair's
-- characters are first replaced by ASCII ones.
-- uses: unmapped_secondary_names, primary_lines, folded_texts
WITH pairs AS (
    SELECT alias, full_name, turned, folded,
        array_to_string(list_distinct([chr(unicode(c)) FOR c IN regexp_extract_all(turned || folded, '.')]), '')
            AS used,
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS plain
    FROM (SELECT alias, turned FROM unmapped_secondary_names JOIN folded_texts ON written = alias)
    JOIN (SELECT DISTINCT full_name, folded FROM primary_lines JOIN folded_texts ON written = full_name)
        ON abs(length(turned) - length(folded)) <= 2
)
SELECT alias, full_name, levenshtein(translate(turned, used, plain), translate(folded, used, plain))::INT AS distance
FROM pairs
WHERE distance <= 2
