WITH days AS (
    SELECT outlet_code, shift_date, bool_and(is_unstaffed) AS is_dark
    FROM required_rows
    WHERE outlet_code IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY outlet_code ORDER BY shift_date)
            - row_number() OVER (PARTITION BY outlet_code, is_dark ORDER BY shift_date) AS island,
        max(shift_date) OVER (PARTITION BY outlet_code) AS last_opening
    FROM days
)
SELECT
    outlet_code,
    min(shift_date) AS first_date,
    max(shift_date) AS last_date,
    count(*) AS dark_days,
    max(shift_date) = max(last_opening) AS is_ongoing
FROM islands
WHERE is_dark
GROUP BY outlet_code, island
HAVING dark_days >= 2
