-- The dated cells of accepted files.
-- uses: all_dated_cells
SELECT * FROM all_dated_cells WHERE accepted
