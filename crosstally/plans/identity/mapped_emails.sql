-- Each mapped email's first alias, and the project on its first line.
-- uses: mapping_lines
SELECT email, arg_min(alias, ord) AS alias, arg_min_null(project, ord) AS team, count(*) AS n_lines
FROM mapping_lines
WHERE email IS NOT NULL
GROUP BY email
