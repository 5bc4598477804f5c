-- uses: primary_lines, folded_texts
SELECT email, full_name, row_number() OVER appearance AS variant_no, count(*) AS n_rows,
    folded = first_value(folded) OVER appearance AS same_when_folded
FROM primary_lines JOIN folded_texts ON written = full_name
GROUP BY email, full_name, folded
WINDOW appearance AS (PARTITION BY email ORDER BY min(place))
QUALIFY count(*) OVER (PARTITION BY email) > 1
