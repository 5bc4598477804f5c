-- The primary days, and each named line once more without a date, since any line can give an email its name.
-- uses: primary_days, primary_lines
FROM primary_days
UNION ALL BY NAME
FROM primary_lines WHERE full_name IS NOT NULL
