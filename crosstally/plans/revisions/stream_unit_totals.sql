-- uses: current_uploads, dated_cells, mapping_lines
WITH cells AS (
    SELECT sender, work_date, if(side = 'primary', hours, 0) AS p, if(side = 'secondary', hours, 0) AS s
    FROM dated_cells JOIN current_uploads USING (side, file_id)
    WHERE hours IS NOT NULL AND person IS NOT NULL AND written_name IS NOT NULL
        AND (side = 'primary' OR person IN (SELECT alias FROM mapping_lines))
)
SELECT sender AS unit_id, date_trunc('month', work_date)::DATE AS work_month,
    sum(p)::DOUBLE AS hours_primary, sum(s)::DOUBLE AS hours_secondary, (sum(p) - sum(s))::DOUBLE AS delta
FROM cells
GROUP BY ALL
