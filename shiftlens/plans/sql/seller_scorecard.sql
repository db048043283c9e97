WITH planned AS (
    SELECT
        planned_seller AS seller_code,
        count(*) AS n,
        count(absence_code) AS absent,
        count(absence_code || substitute_seller) AS covered
    FROM required_rows
    WHERE planned_seller IS NOT NULL
    GROUP BY ALL
),
standing_in AS (
    SELECT substitute_seller AS seller_code, count(*) AS given
    FROM required_rows
    WHERE substitute_seller IS NOT NULL
    GROUP BY ALL
),
names AS (
    SELECT seller_code, last(seller_name ORDER BY received_at, row_id) AS seller_name
    FROM clean_sellers
    GROUP BY ALL
)
SELECT
    seller_code,
    seller_name,
    coalesce(n, 0) AS planned_shifts,
    coalesce(absent, 0) AS absences,
    coalesce(covered, 0) AS covered_absences,
    absent / n AS absence_rate,
    coalesce(given, 0) AS substitutions
FROM planned FULL JOIN standing_in USING (seller_code) LEFT JOIN names USING (seller_code)
