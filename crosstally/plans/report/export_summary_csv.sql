-- uses: employee_summary
SELECT row_number() OVER (ORDER BY email) AS line_no, email, full_name,
    '[' || array_to_string([chr(39) || d || chr(39) FOR d IN days_only_primary], ', ') || ']' AS days_only_primary,
    '[' || array_to_string([chr(39) || d || chr(39) FOR d IN days_only_secondary], ', ') || ']' AS days_only_secondary,
    total_primary, total_secondary, hour_difference, team
FROM employee_summary
