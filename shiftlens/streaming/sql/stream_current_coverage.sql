WITH current_shifts AS (
    SELECT *
    FROM clean_shifts
    WHERE outlet_code IS NOT NULL AND shift IS NOT NULL AND shift_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY outlet_code, shift, shift_date ORDER BY received_at DESC, row_id DESC
    )
)
SELECT
    week_start,
    segment,
    count(*) AS required_shifts,
    count(*) FILTER (planned_seller IS NULL) AS unplanned,
    count(absence_code) FILTER (substitute_seller IS NULL) AS absent_uncovered
FROM current_shifts
WHERE is_required = 1
GROUP BY ALL
