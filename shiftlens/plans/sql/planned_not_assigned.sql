WITH planned AS (
    SELECT
        outlet_code,
        planned_seller,
        EXISTS (
            FROM clean_assignments
            WHERE outlet_code = s.outlet_code
                AND seller_code = s.planned_seller
                AND source_file = s.source_file
        ) AS is_backed,
        EXISTS (
            FROM clean_assignments
            WHERE outlet_code = s.outlet_code AND seller_code = s.planned_seller
        ) AS is_paired
    FROM clean_shifts AS s
    WHERE outlet_code IS NOT NULL AND planned_seller IS NOT NULL
)
SELECT
    outlet_code,
    planned_seller,
    count(*) AS planned_shifts,
    count(*) FILTER (NOT is_backed) AS unbacked_shifts,
    bool_or(is_paired) AS paired_ever
FROM planned
GROUP BY ALL
HAVING unbacked_shifts > 0
