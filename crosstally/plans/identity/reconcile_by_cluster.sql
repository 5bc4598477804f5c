-- uses: identity_clusters, primary_days, secondary_days
WITH cells AS (
    SELECT 'email' AS kind, email AS member, work_date, hours AS p, 0 AS s FROM primary_days
    UNION ALL
    SELECT 'alias', alias, work_date, 0, hours FROM secondary_days
)
SELECT cluster_ord, date_trunc('month', work_date)::DATE AS work_month,
    sum(p)::DOUBLE AS hours_primary, sum(s)::DOUBLE AS hours_secondary, (sum(p) - sum(s))::DOUBLE AS delta
FROM cells JOIN identity_clusters USING (kind, member)
GROUP BY ALL
