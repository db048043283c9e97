WITH listed AS (
    SELECT DISTINCT
        outlet_code,
        seller_code,
        try_strptime(regexp_extract(source_file, '\d{4}_\d\d_\d\d'), '%Y_%m_%d')::DATE AS week
    FROM clean_assignments
    WHERE outlet_code IS NOT NULL AND week IS NOT NULL
),
placed AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY outlet_code ORDER BY week)
            - row_number() OVER (PARTITION BY outlet_code, seller_code ORDER BY week) AS period,
        count(seller_code) OVER (PARTITION BY outlet_code, week) AS sellers,
        max(week) OVER (PARTITION BY outlet_code) AS last_listed
    FROM listed
)
SELECT
    outlet_code,
    seller_code,
    min(week) AS first_week,
    max(week) AS last_week,
    count(*) AS listed_weeks,
    count(*) FILTER (sellers > 1) AS shared_weeks,
    bool_or(week = last_listed) AS is_current
FROM placed
WHERE seller_code IS NOT NULL
GROUP BY outlet_code, seller_code, period
