-- uses: person_days
SELECT email, date_trunc('week', work_date)::DATE AS week_start,
    sum(p)::DOUBLE AS hours_primary, sum(s)::DOUBLE AS hours_secondary, sum(d)::DOUBLE AS delta,
    sum(abs(d))::DOUBLE AS gross_delta, count_if(d <> 0)::INT AS mismatch_days,
    CASE WHEN bool_and(d = 0) THEN 'matched' WHEN sum(d) = 0 THEN 'netted' ELSE 'open' END AS status
FROM person_days
GROUP BY email, week_start
