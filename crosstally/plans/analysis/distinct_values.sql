-- uses: detail
SELECT field, field_value, count(*) AS n_rows
FROM (SELECT email, full_name, project, work_date::VARCHAR AS work_date FROM detail)
UNPIVOT INCLUDE NULLS (field_value FOR field IN (email, full_name, project, work_date))
GROUP BY ALL
