-- uses: dated_cells
SELECT side, file_id, person, if(side = 'primary', written_name, NULL) AS full_name, work_date,
    sum(c.hours)::DOUBLE AS hours, if(sum(c.hours) > 24, 'over_24', 'negative') AS problem
FROM dated_cells c
WHERE person IS NOT NULL AND written_name IS NOT NULL AND (side = 'primary' OR person <> 'Total')
GROUP BY ALL
HAVING sum(c.hours) > 24 OR sum(c.hours) < 0
