WITH RECURSIVE links AS (
    SELECT DISTINCT
        unnest([planned_seller, substitute_seller]) AS seller_code,
        unnest([substitute_seller, planned_seller]) AS other
    FROM clean_shifts
    WHERE planned_seller <> substitute_seller
),
-- Only a seller below all their neighbours can be the smallest of a group.
reached (seller_code, origin) AS (
    SELECT seller_code, seller_code FROM links GROUP BY seller_code HAVING seller_code < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (seller_code)
)
SELECT
    seller_code,
    min(origin) AS group_code,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY seller_code
