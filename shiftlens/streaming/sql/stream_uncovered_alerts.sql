SELECT DISTINCT outlet_code, shift_date, shift, planned_seller, is_assigned
FROM enriched_shifts
WHERE is_required = 1
    AND outlet_code IS NOT NULL
    AND absence_code IS NOT NULL
    AND substitute_seller IS NULL
