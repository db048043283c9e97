SELECT
    row_id, source_file, outlet_code, shift, shift_date, planned_seller, start_time, end_time,
    absence_code, substitute_seller, segment
FROM enriched_shifts
WHERE is_assigned = 0 AND absence_code IS NOT NULL
