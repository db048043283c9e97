SELECT
    shift_date,
    segment,
    count(*) AS required_shifts,
    count(*) FILTER (planned_seller IS NULL) AS unplanned,
    count(absence_code) FILTER (substitute_seller IS NOT NULL) AS absent_covered,
    count(absence_code) FILTER (substitute_seller IS NULL) AS absent_uncovered
FROM required_rows
GROUP BY ALL
