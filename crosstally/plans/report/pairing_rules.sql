-- From primary_facts, secondary_facts and the mapping's lines to the detail of each comparison,
-- with both sides' hours as the decimals p and s.
WITH names AS (SELECT comparison, email, arg_min(full_name, place) AS first_name FROM primary_facts GROUP BY ALL),
aliases AS (SELECT email, arg_min(alias, ord) AS alias FROM lines GROUP BY ALL),
name_sums AS (
    SELECT comparison, email, full_name, work_date, sum(hours) AS p
    FROM primary_facts
    WHERE work_date IS NOT NULL
    GROUP BY ALL
),
left_side AS (
    SELECT comparison, lines.email, full_name, work_date, project, p
    FROM name_sums LEFT JOIN lines ON lines.email = name_sums.email
),
right_side AS (
    SELECT comparison, email, work_date, project, sum(hours) AS s
    FROM secondary_facts JOIN lines ON lines.alias IS NOT DISTINCT FROM secondary_facts.alias
    WHERE email IS NOT NULL AND project IS NOT NULL
    GROUP BY ALL
),
paired AS (FROM left_side FULL JOIN right_side USING (comparison, email, work_date, project))
SELECT comparison, work_date, email, coalesce(first_name, full_name) AS full_name, alias, project,
    coalesce(p, 0) AS p, coalesce(s, 0) AS s
FROM paired LEFT JOIN names USING (comparison, email) LEFT JOIN aliases USING (email)
WHERE coalesce(first_name, paired.full_name) IS NOT NULL
