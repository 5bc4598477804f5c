-- uses: detail, employee_summary, chart_series
WITH figures AS (
    SELECT 'summary' AS report_table, hour_difference AS hours FROM employee_summary
    UNION ALL
    SELECT chart || '_series', hours FROM chart_series
)
SELECT 'detail' AS report_table, strftime(work_date, '%Y-%m') AS section, count(*) AS n_rows,
    sum(abs(p - s))::DOUBLE AS control_total
FROM detail
GROUP BY ALL
UNION ALL
SELECT report_table, 'all', count(hours), coalesce(sum(abs(hours)::DECIMAL(38, 2)), 0)::DOUBLE
FROM (SELECT unnest(['summary', 'hours_series', 'difference_series']) AS report_table)
LEFT JOIN figures USING (report_table)
GROUP BY ALL
