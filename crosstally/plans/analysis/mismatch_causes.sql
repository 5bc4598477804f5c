-- uses: person_days
WITH active AS (SELECT *, date_trunc('month', work_date) AS work_month FROM person_days WHERE p <> 0 OR s <> 0),
months AS (
    SELECT email, work_month, count(*) AS active_days, bool_and(p = 0) OR bool_and(s = 0) AS is_one_sided
    FROM active
    GROUP BY ALL
),
gaps AS (SELECT email, work_month, d, count(*) AS equal_days FROM active GROUP BY ALL),
movable AS (FROM active JOIN months USING (email, work_month) WHERE d <> 0 AND NOT is_one_sided),
choices AS (
    SELECT a.email, a.work_date, first(b.work_date ORDER BY abs(b.work_date - a.work_date), b.work_date) AS choice
    FROM movable a JOIN movable b ON a.email = b.email AND a.d = -b.d AND abs(b.work_date - a.work_date) <= 3
    GROUP BY ALL
),
partners AS (
    SELECT a.email, a.work_date, a.choice AS partner
    FROM choices a JOIN choices b ON a.email = b.email AND a.choice = b.work_date AND b.choice = a.work_date
)
SELECT email, work_date, p::DOUBLE AS hours_primary, s::DOUBLE AS hours_secondary, d::DOUBLE AS delta,
    CASE
        WHEN is_one_sided THEN 'month_missing'
        WHEN partner IS NOT NULL THEN 'wrong_day'
        WHEN p = 0 OR s = 0 THEN 'day_missing'
        WHEN p = 2 * s OR s = 2 * p THEN 'counted_twice'
        WHEN p = 10 * s OR s = 10 * p THEN 'decimal_slip'
        WHEN equal_days > greatest(1, active_days / 2) THEN 'steady_gap'
        WHEN abs(d) <= 0.25 THEN 'rounding'
        ELSE 'unexplained'
    END AS cause
FROM active JOIN months USING (email, work_month) JOIN gaps USING (email, work_month, d)
    LEFT JOIN partners USING (email, work_date)
WHERE d <> 0
