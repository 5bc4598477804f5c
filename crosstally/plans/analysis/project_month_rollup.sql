-- uses: detail
SELECT CASE grouping(project, work_month) WHEN 0 THEN 'project_month' WHEN 1 THEN 'project' ELSE 'all' END AS grain,
    project, work_month, count(DISTINCT email) AS n_people, count(*) AS n_rows,
    count(*) FILTER (p <> s) AS mismatch_rows,
    sum(p)::DOUBLE AS hours_primary, sum(s)::DOUBLE AS hours_secondary, sum(p - s)::DOUBLE AS delta
FROM (SELECT *, date_trunc('month', work_date)::DATE AS work_month FROM detail)
GROUP BY ROLLUP (project, work_month)
HAVING count(*) > 0
