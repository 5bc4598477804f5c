-- uses: bookings, mapping_lines
WITH primary_facts AS (
    SELECT 0 AS comparison, email, full_name, entry_id AS place, work_date, coalesce(hours, 0) AS hours
    FROM bookings
    WHERE email IS NOT NULL AND full_name IS NOT NULL
),
secondary_facts AS (
    SELECT 0 AS comparison, alias, work_date, hours
    FROM bookings
    WHERE side = 'secondary' AND work_date IS NOT NULL AND hours IS NOT NULL
),
lines AS (FROM mapping_lines)
SELECT work_date, email, full_name, alias, project,
    p::DOUBLE AS hours_primary, s::DOUBLE AS hours_secondary, (p - s)::DOUBLE AS delta
FROM (
    -- include: pairing_rules
)
