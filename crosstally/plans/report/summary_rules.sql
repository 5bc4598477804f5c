-- From a detail and mapped_emails to the summary of each comparison.
WITH days AS (
    SELECT comparison, email, full_name, work_date, strftime(work_date, '%d') AS label,
        bool_or(d.p > 0) AS in_primary, bool_or(d.s > 0) AS in_secondary, sum(d.p) AS p, sum(d.s) AS s
    FROM detail d
    GROUP BY ALL
)
SELECT comparison, email, full_name,
    coalesce(list(label ORDER BY label) FILTER (in_primary AND NOT in_secondary), []) AS days_only_primary,
    coalesce(list(label ORDER BY label) FILTER (in_secondary AND NOT in_primary), []) AS days_only_secondary,
    round_even(sum(p)::VARCHAR::DOUBLE * 100, 0) / 100 AS total_primary,
    round_even(sum(s)::VARCHAR::DOUBLE * 100, 0) / 100 AS total_secondary,
    round_even(sum(p - s)::VARCHAR::DOUBLE * 100, 0) / 100 AS hour_difference,
    team
FROM days JOIN mapped_emails USING (email)
GROUP BY comparison, email, full_name, team
