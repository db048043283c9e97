SELECT
    grouping(agency, segment, weekday_letter, shift)::INTEGER AS level,
    agency, segment, weekday_letter, shift,
    count(*) AS required_shifts,
    count(*) FILTER (planned_seller IS NULL) AS unplanned,
    count(absence_code) AS absent,
    count(*) FILTER (is_unstaffed) AS unstaffed
FROM required_rows
GROUP BY CUBE (agency, segment, weekday_letter, shift)
HAVING count(*) > 0
