SELECT
    row_number() OVER (ORDER BY planned_seller, substitute_seller, absence_code)::INTEGER
        AS position,
    planned_seller, substitute_seller, absence_code, count(*) AS shifts
FROM required_rows
WHERE COLUMNS(['planned_seller', 'substitute_seller', 'absence_code']) IS NOT NULL
GROUP BY planned_seller, substitute_seller, absence_code
QUALIFY position <= 20
