-- uses: primary_mentions, secondary_days, mapping_lines, folded_texts
WITH forms AS (SELECT written, folded FROM folded_texts WHERE folded <> ''),
primary_facts AS (
    SELECT 0 AS comparison, folded AS email, full_name, place, work_date, hours
    FROM primary_mentions JOIN forms ON written = email
),
secondary_facts AS (
    SELECT 0 AS comparison, folded AS alias, work_date, hours FROM secondary_days LEFT JOIN forms ON written = alias
),
lines AS (
    SELECT ord, e.folded AS email, a.folded AS alias, project
    FROM mapping_lines LEFT JOIN forms e ON e.written = email LEFT JOIN forms a ON a.written = alias
),
detail AS (
    -- include: pairing_rules
)
SELECT email, full_name, sum(p)::DOUBLE AS total_primary, sum(s)::DOUBLE AS total_secondary,
    sum(p - s)::DOUBLE AS hour_difference, count(*) FILTER (p <> s) AS mismatch_rows
FROM detail
WHERE email IS NOT NULL
GROUP BY ALL
