SELECT
    count(absence_code) FILTER (substitute_seller IS NULL) AS absent_uncovered,
    count(absence_code) FILTER (substitute_seller IS NOT NULL) AS absent_covered,
    count(*) - count(absence_code) AS not_absent
FROM clean_shifts
