WITH known AS (
    SELECT seller_code AS planned_seller, received_at, contract_type, seller_status, true AS listed
    FROM clean_sellers
    QUALIFY row_id = max(row_id) OVER (PARTITION BY seller_code, received_at)
)
SELECT
    listed IS NOT NULL AS is_listed,
    contract_type,
    seller_status,
    count(*) AS planned_shifts,
    count(absence_code) AS absences,
    count(absence_code) / count(*) AS absence_rate,
    count(DISTINCT planned_seller) AS sellers
FROM required_rows ASOF LEFT JOIN known USING (planned_seller, received_at)
WHERE planned_seller IS NOT NULL
GROUP BY ALL
