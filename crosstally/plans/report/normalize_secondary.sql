-- uses: project_hours
SELECT email, work_date, project, hours::DOUBLE AS hours FROM project_hours
