SELECT
    outlet_code, planned_seller, shift, substitute_seller, absence_code,
    count(*) AS shifts,
    count(*) FILTER (is_required = 1) AS required_shifts
FROM clean_shifts
WHERE COLUMNS(['outlet_code', 'planned_seller', 'shift', 'substitute_seller', 'absence_code'])
    IS NOT NULL
GROUP BY ALL
