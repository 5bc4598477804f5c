-- uses: bookings, alias_links
WITH counted AS (FROM bookings WHERE work_date IS NOT NULL AND hours IS NOT NULL),
owned AS (
    SELECT email, work_date, epoch_us(recorded_at) AS moment, hours FROM counted WHERE email IS NOT NULL
    UNION ALL
    SELECT alias_links.email, work_date, epoch_us(recorded_at), -hours FROM counted JOIN alias_links USING (alias)
),
reviews AS (
    SELECT unnest(generate_series(
        date_trunc('week', make_timestamp(min(moment))),
        date_trunc('week', make_timestamp(max(moment))) + INTERVAL 7 DAY,
        INTERVAL 7 DAY
    ))::DATE AS review
    FROM owned
),
differing AS (
    SELECT email, work_date, review, sum(hours) AS d,
        review - 7 * (row_number() OVER (PARTITION BY email, work_date ORDER BY review))::INT AS run
    FROM owned JOIN reviews ON moment < epoch_us(review)
    GROUP BY email, work_date, review
    HAVING d <> 0
),
runs AS (
    SELECT email, work_date, min(review) AS opened_on, max(review) + 7 AS next_review,
        arg_min(d, review) AS opening_delta, arg_max(d, review) AS last_delta,
        (SELECT max(review) FROM reviews) AS last_review
    FROM differing
    GROUP BY email, work_date, run
)
SELECT email, work_date, (row_number() OVER (PARTITION BY email, work_date ORDER BY opened_on))::INT AS case_no,
    opened_on, CASE WHEN next_review <= last_review THEN next_review END AS settled_on,
    opening_delta::DOUBLE AS opening_delta, last_delta::DOUBLE AS last_delta,
    (least(next_review, last_review) - opened_on)::INT AS age_days
FROM runs
