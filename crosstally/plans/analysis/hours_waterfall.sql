-- uses: all_dated_cells, mapping_lines, sheet_emails
WITH complete AS (FROM mapping_lines WHERE email IS NOT NULL AND project IS NOT NULL),
rostered AS (FROM complete JOIN sheet_emails USING (email) WHERE full_name IS NOT NULL),
fates AS (
    SELECT side, hours,
        CASE
            WHEN NOT accepted THEN 'rejected_file'
            WHEN side = 'primary' THEN CASE
                WHEN person IS NULL THEN 'no_email'
                WHEN written_name IS NULL THEN 'no_name'
                WHEN NOT EXISTS (FROM mapping_lines WHERE email = person) THEN 'unmapped'
                ELSE 'reported'
            END
            WHEN NOT EXISTS (FROM mapping_lines WHERE alias IS NOT DISTINCT FROM person) THEN 'unmapped'
            WHEN NOT EXISTS (FROM complete WHERE alias IS NOT DISTINCT FROM person) THEN 'incomplete_mapping'
            WHEN NOT EXISTS (FROM rostered WHERE alias IS NOT DISTINCT FROM person) THEN 'off_roster'
            ELSE 'reported'
        END AS fate
    FROM all_dated_cells
    WHERE hours IS NOT NULL
)
SELECT side, fate, count(*) AS n_cells, sum(hours)::DOUBLE AS hours FROM fates GROUP BY ALL
