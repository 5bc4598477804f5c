-- uses: person_days
SELECT email, work_date, p::DOUBLE AS hours_primary, s::DOUBLE AS hours_secondary, d::DOUBLE AS delta
FROM person_days
