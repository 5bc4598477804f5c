-- Each booking of both feeds once. Hours are null unless they are usable.
-- uses: missing_tokens
SELECT DISTINCT side, entry_id, work_date, recorded_at, booked_hours,
    TRY_CAST(booked_hours::VARCHAR AS DECIMAL(18, 6)) AS hours,
    CASE WHEN email NOT IN (FROM missing_tokens) THEN email END AS email,
    CASE WHEN full_name NOT IN (FROM missing_tokens) THEN full_name END AS full_name,
    CASE WHEN alias NOT IN (FROM missing_tokens) THEN alias END AS alias
FROM (
    SELECT 'primary' AS side, * FROM primary_entries
    UNION ALL BY NAME
    SELECT 'secondary' AS side, * FROM secondary_entries
)
