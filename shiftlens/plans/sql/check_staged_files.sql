WITH files AS (
    SELECT source_file AS name FROM shifts
    UNION SELECT source_file FROM assignments
    UNION SELECT source_file FROM sellers
),
lines AS (
    SELECT source_file, source_row, list_sort(list(slot)) AS slots FROM shifts GROUP BY ALL
)
SELECT *, least(shift_rows, assignment_rows, seller_rows) > 0 AND broken_lines = 0 AS is_complete
FROM (
    SELECT
        name AS source_file,
        (SELECT count(*) FROM shifts WHERE source_file = name) AS shift_rows,
        (SELECT count(*) FROM assignments WHERE source_file = name) AS assignment_rows,
        (SELECT count(*) FROM sellers WHERE source_file = name) AS seller_rows,
        (SELECT count(*) FROM lines WHERE source_file = name) AS roster_lines,
        (SELECT count(DISTINCT outlet_code) FROM shifts WHERE source_file = name) AS outlets,
        (SELECT count(*) FROM lines WHERE source_file = name AND slots <> range(13)) AS broken_lines
    FROM files
)
