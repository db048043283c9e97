SELECT
    seller_code,
    count(*) FILTER (role = 'planned') AS planned_rows,
    count(*) FILTER (role = 'substitute') AS substitute_rows,
    count(*) FILTER (role = 'assigned') AS assignment_rows
FROM (
    SELECT planned_seller AS seller_code, 'planned' AS role FROM clean_shifts
    UNION ALL
    SELECT substitute_seller, 'substitute' FROM clean_shifts
    UNION ALL
    SELECT seller_code, 'assigned' FROM clean_assignments
)
ANTI JOIN clean_sellers USING (seller_code)
WHERE seller_code IS NOT NULL
GROUP BY ALL
