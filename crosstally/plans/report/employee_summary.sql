-- uses: detail, mapped_emails
SELECT * EXCLUDE (comparison)
FROM (
    -- include: summary_rules
)
