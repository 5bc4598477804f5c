-- uses: current_uploads, primary_days
WITH sums AS (
    SELECT file_id, sender, email, full_name, work_date, sum(hours) AS booked
    FROM primary_days JOIN current_uploads USING (file_id)
    WHERE side = 'primary'
    GROUP BY ALL
)
SELECT email, full_name, work_date, list(file_id ORDER BY file_id) AS file_ids,
    count(DISTINCT sender)::INT AS n_units, sum(booked)::DOUBLE AS hours
FROM sums
WHERE booked > 0
GROUP BY ALL
HAVING count(*) > 1
