-- uses: secondary_days, mapping_lines
SELECT alias, count(DISTINCT file_id) AS n_files, count(DISTINCT work_date) AS n_days,
    min(work_date) AS first_date, max(work_date) AS last_date, sum(hours)::DOUBLE AS hours
FROM secondary_days ANTI JOIN mapping_lines USING (alias)
WHERE alias <> 'Total'
GROUP BY ALL
