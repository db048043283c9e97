SELECT segment, absence_code, planned_seller, count(*) AS shifts
FROM required_rows
WHERE COLUMNS(['segment', 'absence_code', 'planned_seller']) IS NOT NULL
GROUP BY ALL
