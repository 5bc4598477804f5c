-- Each person's days with every hour counted once, as the decimals p, s and their difference d.
-- uses: primary_days, secondary_days, alias_links
SELECT email, work_date, sum(c.p) AS p, sum(c.s) AS s, sum(c.p) - sum(c.s) AS d
FROM (
    SELECT email, work_date, hours AS p, 0 AS s FROM primary_days
    UNION ALL
    SELECT email, work_date, 0, hours FROM secondary_days JOIN alias_links USING (alias)
) c
SEMI JOIN primary_days USING (email)
GROUP BY ALL
