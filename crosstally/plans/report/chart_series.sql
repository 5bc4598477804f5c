-- uses: employee_summary
SELECT if(series = 'hour_difference', 'difference', 'hours') AS chart, series, axis_no, email, hours
FROM (SELECT *, row_number() OVER (ORDER BY email) AS axis_no FROM employee_summary)
UNPIVOT (hours FOR series IN (total_primary, total_secondary, hour_difference))
