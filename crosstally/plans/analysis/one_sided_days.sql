-- uses: detail
SELECT email, work_date, if(bool_or(p > 0), 'primary', 'secondary') AS only_in,
    sum(p)::DOUBLE AS hours_primary, sum(s)::DOUBLE AS hours_secondary
FROM detail
WHERE email IS NOT NULL
GROUP BY email, work_date
HAVING bool_or(p > 0) <> bool_or(s > 0)
