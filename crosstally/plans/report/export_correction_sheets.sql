-- uses: person_days, mapping_lines, alias_links
WITH own_aliases AS (
    SELECT email, arg_min(alias, ord) AS alias
    FROM mapping_lines
    WHERE email IS NOT NULL AND alias IN (SELECT alias FROM alias_links GROUP BY alias HAVING count(*) = 1)
    GROUP BY email
),
months AS (
    SELECT email, date_trunc('month', work_date)::DATE AS work_month, bool_or(p <> 0) AS has_primary, sum(d) AS net,
        map(list(day(work_date)) FILTER (d <> 0), list(d::VARCHAR) FILTER (d <> 0)) AS deltas
    FROM person_days
    GROUP BY ALL
    HAVING bool_or(d <> 0)
)
SELECT email, work_month, alias,
    CASE WHEN NOT has_primary THEN 'no_primary' WHEN alias IS NULL THEN 'no_own_alias' ELSE 'ready' END AS status,
    [deltas[number] FOR number IN generate_series(1, day(last_day(work_month)))] AS cells,
    net::DOUBLE AS net_hours
FROM months LEFT JOIN own_aliases USING (email)
