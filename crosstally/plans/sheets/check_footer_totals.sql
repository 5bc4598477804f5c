-- uses: dated_cells
WITH marked AS (
    SELECT *, coalesce(written_name = 'Total', false) AND (side = 'secondary' OR person IS NULL) AS is_footer
    FROM dated_cells
),
footers AS (FROM marked WHERE is_footer QUALIFY row_no = max(row_no) OVER (PARTITION BY side, file_id)),
sums AS (
    SELECT side, file_id, col_no, coalesce(sum(hours) FILTER (NOT is_footer), 0) AS summed FROM marked GROUP BY ALL
)
SELECT side, file_id, col_no, work_date, hours::DOUBLE AS stated, summed::DOUBLE AS computed,
    (hours - summed)::DOUBLE AS difference
FROM footers JOIN sums USING (side, file_id, col_no)
WHERE abs(hours - summed) >= 0.01
