-- Secondary hours per email, day and project, as decimals.
-- uses: secondary_days, mapping_lines
SELECT email, work_date, project, sum(hours) AS hours
FROM secondary_days s JOIN mapping_lines m ON m.alias IS NOT DISTINCT FROM s.alias
WHERE email IS NOT NULL AND project IS NOT NULL
GROUP BY ALL
