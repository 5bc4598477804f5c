-- uses: primary_days, secondary_days, mapping_lines
WITH days AS (
    SELECT 'primary' AS side, email AS person, work_date, sum(hours) AS total FROM primary_days GROUP BY ALL
    UNION ALL
    SELECT 'secondary', alias, work_date, sum(hours) FROM secondary_days WHERE alias <> 'Total' GROUP BY ALL
),
months AS (
    SELECT side, person, list((work_date, total) ORDER BY work_date) AS pattern, count(*) FILTER (total > 0) AS worked
    FROM days
    WHERE total <> 0
    GROUP BY side, person, date_trunc('month', work_date)
),
telling AS (FROM months WHERE worked >= 5 QUALIFY count(*) OVER (PARTITION BY side, pattern) = 1)
SELECT s.person AS alias, p.person AS email, count(*) AS n_months, sum(s.worked)::BIGINT AS n_days,
    count(*) OVER (PARTITION BY s.person) > 1 AS is_ambiguous
FROM telling s JOIN telling p USING (pattern) ANTI JOIN mapping_lines known ON known.alias = s.person
WHERE s.side = 'secondary' AND p.side = 'primary'
GROUP BY s.person, p.person
