SELECT
    row_id, source_file, outlet_code, shift, shift_date, planned_seller, start_time, end_time,
    absence_code, substitute_seller, segment
FROM shifts
WHERE EXISTS (FROM assignments WHERE outlet_code IS NOT DISTINCT FROM shifts.outlet_code)
