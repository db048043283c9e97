SELECT
    worker AS seller_code, shift_date, shift,
    count(DISTINCT outlet_code) AS outlets,
    count(DISTINCT outlet_code) FILTER (substitute_seller IS NOT NULL) AS as_substitute,
    min(outlet_code) AS first_outlet,
    max(outlet_code) AS last_outlet
FROM clean_shifts
WHERE COLUMNS(['worker', 'shift_date', 'shift', 'outlet_code']) IS NOT NULL
GROUP BY ALL
HAVING outlets >= 2
