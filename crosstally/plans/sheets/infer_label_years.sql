-- uses: sheet_date_axis
WITH received AS (SELECT file_id, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM uploads),
inferred AS (
    SELECT file_id, received_on,
        list_max([
            d FOR d IN [try_strptime(label || '-' || (year(received_on) + n), '%d-%b-%Y')::DATE FOR n IN range(-9, 2)]
            IF d <= received_on + 31
        ]) AS work_date
    FROM sheet_date_axis JOIN received USING (file_id)
    WHERE side = 'secondary' AND regexp_full_match(label, '\d\d?-[A-Za-z]{3}')
)
SELECT file_id, count(*)::INT AS n_labels, min(work_date) AS first_date, max(work_date) AS last_date,
    count_if(year(work_date) <> year(received_on))::INT AS n_misdated
FROM inferred
WHERE work_date IS NOT NULL
GROUP BY ALL
