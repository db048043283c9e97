SELECT segment, planned_seller, count(*) AS shifts, (sum(count(*)) OVER ())::BIGINT AS all_shifts
FROM required_rows
WHERE segment IS NOT NULL AND planned_seller IS NOT NULL
GROUP BY segment, planned_seller
