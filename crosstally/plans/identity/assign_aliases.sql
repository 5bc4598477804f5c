-- uses: close_names, unmapped_primary_people
WITH RECURSIVE candidates AS (
    SELECT alias, email, full_name, distance, row_number() OVER (ORDER BY distance, alias, email) AS turn
    FROM close_names JOIN unmapped_primary_people USING (full_name)
),
walk (turn, taken, aliases, emails) AS (
    SELECT 0::BIGINT, false, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT c.turn, NOT list_contains(aliases, alias) AND NOT list_contains(emails, email) AS is_free,
        if(is_free, list_append(aliases, alias), aliases), if(is_free, list_append(emails, email), emails)
    FROM walk JOIN candidates c ON c.turn = walk.turn + 1
)
SELECT alias, email, full_name, distance FROM candidates JOIN walk USING (turn) WHERE taken
