SELECT
    source_file, source_row, outlet_code, cells[2] AS outlet_name, cells[3] AS outlet_type,
    cells[4] AS address, cells[5] AS town, cells[6] AS postal_code, cells[7] AS agency,
    operating_days, cells[9] AS area_m2, cells[10] AS footfall, cells[11] AS balance,
    cells[12] AS notes, slot, shift, shift_date, planned_seller, start_time, end_time,
    absence_code, substitute_seller, segment
FROM grid_shifts
