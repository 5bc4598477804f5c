-- uses: person_days
WITH differing AS (FROM person_days WHERE d <> 0),
choices AS (
    SELECT a.email, a.work_date, a.d, first(b.work_date ORDER BY abs(b.work_date - a.work_date), b.work_date) AS choice
    FROM differing a JOIN differing b ON a.email = b.email AND a.d = -b.d AND abs(b.work_date - a.work_date) <= 3
    GROUP BY ALL
)
SELECT a.email, a.work_date AS primary_date, a.choice AS secondary_date, a.d::DOUBLE AS hours,
    (a.choice - a.work_date)::INT AS shift_days
FROM choices a JOIN choices b ON a.email = b.email AND a.choice = b.work_date AND b.choice = a.work_date
WHERE a.d > 0
