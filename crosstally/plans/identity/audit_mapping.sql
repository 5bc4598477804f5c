-- uses: mapping_lines, sheet_lines
WITH judged AS (
    SELECT *,
        email IS NULL AS no_email,
        alias IS NULL AS no_alias,
        project IS NULL AS no_project,
        ord > min(ord) OVER (PARTITION BY email, alias, project) AS repeated_line,
        count(email) OVER (PARTITION BY email) > 1 AS repeated_email,
        alias IS NOT NULL AND count(DISTINCT email) OVER (PARTITION BY alias) > 1 AS shared_alias,
        NOT EXISTS (FROM sheet_lines WHERE accepted AND side = 'primary' AND person = email)
            AND NOT EXISTS (FROM sheet_lines WHERE accepted AND side = 'secondary' AND person = alias) AS unused
    FROM mapping_lines
)
SELECT ord, problem, email, alias, project
FROM judged
UNPIVOT (applies FOR problem IN (no_email, no_alias, no_project, repeated_line, repeated_email, shared_alias, unused))
WHERE applies
