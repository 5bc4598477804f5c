-- uses: bookings, mapping_lines
WITH counted AS (FROM bookings WHERE work_date IS NOT NULL AND hours IS NOT NULL),
routed AS (
    SELECT email, work_date, project, hours AS p, 0 AS s FROM counted JOIN mapping_lines USING (email)
    UNION ALL
    SELECT m.email, work_date, project, 0, hours
    FROM counted c JOIN mapping_lines m ON m.alias IS NOT DISTINCT FROM c.alias
    WHERE side = 'secondary' AND m.email IS NOT NULL AND project IS NOT NULL
)
SELECT email, work_date, project,
    sum(p)::DOUBLE AS hours_primary, sum(s)::DOUBLE AS hours_secondary, (sum(p) - sum(s))::DOUBLE AS delta
FROM routed
GROUP BY ALL
