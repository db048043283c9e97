SELECT
    row_id, source_file, outlet_code, outlet_name, operating_days, shift, shift_date, start_time,
    end_time, absence_code, substitute_seller, segment
FROM required_rows
WHERE planned_seller IS NULL
