-- uses: detail
SELECT work_date, email, full_name, alias, project,
    p::DOUBLE AS hours_primary, s::DOUBLE AS hours_secondary, (p - s)::DOUBLE AS delta
FROM detail
