-- uses: bookings, alias_links
WITH counted AS (
    SELECT *, date_trunc('month', work_date)::DATE AS work_month,
        epoch_us(recorded_at) >= epoch_us(work_month + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS is_late
    FROM bookings
    WHERE work_date IS NOT NULL AND hours IS NOT NULL
),
owned AS (
    SELECT email, work_month, is_late, hours AS p, 0 AS s FROM counted WHERE email IS NOT NULL
    UNION ALL
    SELECT alias_links.email, work_month, is_late, 0, hours FROM counted JOIN alias_links USING (alias)
)
SELECT email, work_month,
    sum(if(is_late, 0, p - s))::DOUBLE AS delta_at_close,
    sum(if(is_late, p, 0))::DOUBLE AS late_primary,
    sum(if(is_late, s, 0))::DOUBLE AS late_secondary,
    count(*) FILTER (is_late) AS late_entries,
    sum(p - s)::DOUBLE AS delta_final
FROM owned
GROUP BY ALL
