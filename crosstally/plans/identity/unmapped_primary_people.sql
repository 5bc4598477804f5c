-- uses: sheet_emails, mapping_lines, dated_cells, folded_texts
WITH sums AS (SELECT person AS email, sum(hours) AS hours FROM dated_cells WHERE side = 'primary' GROUP BY ALL),
spellings AS (
    SELECT folded, arg_min(email, ord) AS similar_email
    FROM mapping_lines JOIN folded_texts ON written = email
    GROUP BY ALL
)
SELECT email, full_name, n_files, coalesce(hours, 0)::DOUBLE AS hours, similar_email
FROM sheet_emails
ANTI JOIN mapping_lines USING (email)
LEFT JOIN sums USING (email)
JOIN folded_texts ON written = email
LEFT JOIN spellings USING (folded)
