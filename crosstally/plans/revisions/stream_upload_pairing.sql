SELECT unit_id, period_start,
    min(received_at) FILTER (side = 'primary') AS first_primary_at,
    min(received_at) FILTER (side = 'secondary') AS first_secondary_at,
    count(*) AS n_files,
    CASE WHEN count(DISTINCT side) = 2 THEN greatest(first_primary_at, first_secondary_at) END AS ready_at,
    CASE
        WHEN count(DISTINCT side) = 1 THEN 'only_' || min(side)
        WHEN abs(epoch_us(first_primary_at) - epoch_us(first_secondary_at)) <= 168 * 3600000000 THEN 'ready'
        ELSE 'ready_late'
    END AS status
FROM uploads
WHERE period_start IS NOT NULL AND side IN ('primary', 'secondary')
GROUP BY unit_id, period_start
