SELECT
    row_id, source_file, outlet_code, shift, shift_date, planned_seller, start_time, end_time,
    absence_code, substitute_seller, segment
FROM clean_shifts
WHERE shift_date = DATE '2022-01-03'
