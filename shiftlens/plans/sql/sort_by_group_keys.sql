SELECT segment, planned_seller, count(*) AS shifts
FROM required_rows
WHERE segment IS NOT NULL AND planned_seller IS NOT NULL
GROUP BY ALL
ORDER BY segment, planned_seller
