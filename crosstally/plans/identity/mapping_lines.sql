-- The master mapping with null for missing values.
-- uses: missing_tokens
SELECT ord,
    CASE WHEN email NOT IN (FROM missing_tokens) THEN email END AS email,
    CASE WHEN alias NOT IN (FROM missing_tokens) THEN alias END AS alias,
    CASE WHEN project NOT IN (FROM missing_tokens) THEN project END AS project
FROM identity_map
