SELECT
    row_id,
    coalesce(outlet_code::VARCHAR, 'nan') AS outlet_code,
    coalesce(area_m2::VARCHAR, 'nan') AS area_m2,
    coalesce(footfall::VARCHAR, 'nan') AS footfall,
    coalesce(balance::VARCHAR, 'nan') AS balance,
    coalesce(shift_date::VARCHAR, 'nan') AS shift_date,
    coalesce(planned_seller, 'nan') AS planned_seller
FROM clean_shifts
