-- uses: primary_days, secondary_days, mapping_lines, mapped_emails
WITH primary_facts AS (SELECT date_trunc('month', work_date)::DATE AS comparison, * FROM primary_days),
secondary_facts AS (SELECT date_trunc('month', work_date)::DATE AS comparison, * FROM secondary_days),
lines AS (FROM mapping_lines),
detail AS (
    -- include: pairing_rules
)
SELECT * RENAME (comparison AS work_month)
FROM (
    -- include: summary_rules
)
