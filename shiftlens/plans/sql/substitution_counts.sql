SELECT planned_seller, substitute_seller, absence_code, count(*) AS shifts
FROM required_rows
WHERE COLUMNS(['planned_seller', 'substitute_seller', 'absence_code']) IS NOT NULL
GROUP BY ALL
