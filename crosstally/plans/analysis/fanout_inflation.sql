-- uses: detail, primary_days, secondary_days, mapping_lines, mapped_emails
WITH reported AS (SELECT email, sum(p) AS p, sum(s) AS s FROM detail GROUP BY ALL),
primary_source AS (SELECT email, sum(hours) AS cells_p FROM primary_days GROUP BY ALL),
secondary_source AS (
    SELECT email, sum(hours) AS cells_s
    FROM secondary_days d
    JOIN (SELECT DISTINCT email, alias FROM mapping_lines WHERE project IS NOT NULL) m
        ON m.alias IS NOT DISTINCT FROM d.alias
    GROUP BY ALL
)
SELECT email, n_lines AS mapping_lines,
    coalesce(cells_p, 0)::DOUBLE AS source_primary, p::DOUBLE AS reported_primary,
    coalesce(cells_s, 0)::DOUBLE AS source_secondary, s::DOUBLE AS reported_secondary
FROM reported
JOIN mapped_emails USING (email)
LEFT JOIN primary_source USING (email)
LEFT JOIN secondary_source USING (email)
WHERE p <> coalesce(cells_p, 0) OR s <> coalesce(cells_s, 0)
