-- uses: person_days
WITH balances AS (SELECT *, sum(d) OVER (PARTITION BY email ORDER BY work_date) AS b FROM person_days),
spells AS (SELECT *, count(*) FILTER (b = 0) OVER (PARTITION BY email ORDER BY work_date) AS spell FROM balances)
SELECT email, work_date, d::DOUBLE AS delta, b::DOUBLE AS balance,
    CASE WHEN b <> 0 THEN min(work_date) OVER (PARTITION BY email, spell, b <> 0) END AS open_since
FROM spells
