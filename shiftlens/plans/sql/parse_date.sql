SELECT raw.shift_date AS date_text, count(*) AS shifts, clean_shifts.shift_date
FROM shifts AS raw JOIN clean_shifts USING (row_id)
GROUP BY ALL
