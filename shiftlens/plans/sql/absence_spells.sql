WITH days AS (
    SELECT planned_seller, absence_code, shift_date, count(substitute_seller) > 0 AS is_covered
    FROM clean_shifts
    WHERE COLUMNS(['planned_seller', 'absence_code', 'shift_date']) IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT *
    FROM days AS this
    WHERE NOT EXISTS (
        FROM days
        WHERE planned_seller = this.planned_seller
            AND absence_code = this.absence_code
            AND this.shift_date - shift_date BETWEEN 1 AND 3
    )
)
SELECT
    planned_seller,
    absence_code,
    starts.shift_date AS first_date,
    max(days.shift_date) AS last_date,
    count(*) AS absent_days,
    count(*) FILTER (days.is_covered) AS covered_days
FROM days ASOF JOIN starts USING (planned_seller, absence_code, shift_date)
GROUP BY ALL
