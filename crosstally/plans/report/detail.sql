-- The detail of all accepted sheets, with both sides' hours as the decimals p and s.
-- uses: primary_mentions, secondary_days, mapping_lines
WITH primary_facts AS (SELECT 0 AS comparison, * FROM primary_mentions),
secondary_facts AS (SELECT 0 AS comparison, * FROM secondary_days),
lines AS (FROM mapping_lines)
FROM (
    -- include: pairing_rules
)
