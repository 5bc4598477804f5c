-- uses: usable_uploads, dated_cells
WITH steps AS (
    SELECT side, file_id, lag(file_id) OVER (PARTITION BY side, file_path ORDER BY received_at, file_id) AS earlier_id
    FROM usable_uploads
    QUALIFY earlier_id IS NOT NULL
),
sums AS (
    SELECT side, file_id, person, work_date, sum(hours) AS hours
    FROM dated_cells
    WHERE person <> 'Total'
    GROUP BY ALL
),
earlier AS (FROM steps JOIN (SELECT * RENAME (file_id AS earlier_id) FROM sums) USING (side, earlier_id)),
later AS (FROM steps JOIN sums USING (side, file_id))
SELECT side, file_id, earlier_id AS previous_file_id, person, work_date,
    coalesce(earlier.hours, 0)::DOUBLE AS old_hours, coalesce(later.hours, 0)::DOUBLE AS new_hours
FROM earlier FULL JOIN later USING (side, file_id, earlier_id, person, work_date)
WHERE coalesce(earlier.hours, 0) <> coalesce(later.hours, 0)
