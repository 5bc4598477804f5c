-- uses: primary_days, mapping_lines
SELECT m.email, full_name, work_date, alias, project, hours
FROM (SELECT email, full_name, work_date, sum(hours)::DOUBLE AS hours FROM primary_days GROUP BY ALL) p
LEFT JOIN mapping_lines m ON m.email = p.email
