-- uses: project_hours, primary_lines
SELECT email, project, count(*) AS n_days, min(work_date) AS first_date, max(work_date) AS last_date,
    sum(hours)::DOUBLE AS hours
FROM project_hours ANTI JOIN (FROM primary_lines WHERE full_name IS NOT NULL) USING (email)
GROUP BY ALL
