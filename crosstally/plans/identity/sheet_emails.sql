-- Each email on accepted primary sheets, with its first name, if any.
-- uses: primary_lines
SELECT email, arg_min(full_name, place) AS full_name, count(DISTINCT file_id) AS n_files
FROM primary_lines
GROUP BY email
