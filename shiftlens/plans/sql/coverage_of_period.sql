SELECT
    segment,
    count(*) FILTER (planned_seller IS NULL) AS unplanned,
    count(outlet_code) AS total,
    unplanned / nullif(total, 0) AS unplanned_ratio,
    total - unplanned AS planned
FROM required_rows
WHERE segment IS NOT NULL AND shift_date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
GROUP BY segment
HAVING unplanned > 0
