SELECT
    outlet_code, shift, shift_date,
    count(*) AS copies,
    count(DISTINCT source_file) AS files,
    min(row_id) AS first_row_id
FROM clean_shifts
GROUP BY ALL
HAVING copies > 1
