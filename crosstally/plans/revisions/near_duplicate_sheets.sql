-- uses: primary_days
WITH elements AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, email, full_name, col_no, hours FROM primary_days WHERE hours <> 0)
)
SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM elements a JOIN elements b USING (email, full_name, col_no, hours)
WHERE a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
