-- uses: employee_summary
SELECT team, (row_number() OVER (PARTITION BY team ORDER BY abs(hour_difference) DESC, email))::INT AS rank_no,
    email, full_name, hour_difference,
    abs(hour_difference) / (sum(abs(hour_difference)::DECIMAL(38, 2)) OVER (PARTITION BY team))::DOUBLE AS team_share
FROM employee_summary
WHERE hour_difference <> 0
QUALIFY rank_no <= 5
