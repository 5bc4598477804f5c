-- uses: close_names, primary_lines
SELECT alias, (row_number() OVER (PARTITION BY alias ORDER BY min(c.distance), email))::INT AS rank_no,
    email, min(c.distance) AS distance
FROM close_names c JOIN primary_lines USING (full_name)
GROUP BY alias, email
QUALIFY rank_no <= 3
