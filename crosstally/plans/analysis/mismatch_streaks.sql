-- uses: person_days
WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY email ORDER BY work_date)
            - row_number() OVER (PARTITION BY email, d = 0 ORDER BY work_date) AS island
    FROM person_days
    WHERE p <> 0 OR s <> 0
)
SELECT email, min(work_date) AS start_date, max(work_date) AS end_date, count(*)::INT AS n_days,
    sum(d)::DOUBLE AS delta
FROM islands
WHERE d <> 0
GROUP BY email, island
HAVING count(*) >= 3
