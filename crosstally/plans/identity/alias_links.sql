-- The distinct pairs of alias and email.
-- uses: mapping_lines
SELECT DISTINCT alias, email FROM mapping_lines WHERE alias IS NOT NULL AND email IS NOT NULL
