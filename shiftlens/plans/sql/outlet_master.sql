SELECT
    outlet_code, outlet_name, outlet_type, town, agency, operating_days,
    min(shift_date) OVER outlet AS first_date,
    max(shift_date) OVER outlet AS last_date,
    count(DISTINCT operating_days) OVER outlet AS day_patterns,
    (SELECT count(DISTINCT seller_code) FROM clean_assignments WHERE outlet_code = s.outlet_code)
        AS assigned_sellers
FROM clean_shifts AS s
WHERE outlet_code IS NOT NULL
WINDOW outlet AS (PARTITION BY outlet_code)
QUALIFY 1 = row_number() OVER (
    outlet ORDER BY shift_date DESC NULLS LAST, received_at DESC, row_id DESC
)
