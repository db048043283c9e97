WITH listed AS (
    SELECT DISTINCT outlet_code, week_start AS listed_week
    FROM clean_shifts
    WHERE outlet_code IS NOT NULL AND week_start IS NOT NULL
),
spanned AS (
    SELECT
        outlet_code,
        unnest(range(min(listed_week), max(listed_week), INTERVAL 7 DAY))::DATE AS week_start
    FROM listed
    GROUP BY outlet_code
)
SELECT
    outlet_code,
    week_start,
    max(listed_week) FILTER (listed_week < week_start) AS previous_listed,
    min(listed_week) FILTER (listed_week > week_start) AS next_listed
FROM spanned JOIN listed USING (outlet_code)
GROUP BY outlet_code, week_start
HAVING NOT bool_or(listed_week = week_start)
