WITH names AS (
    SELECT column_name
    FROM (DESCRIBE shifts)
    WHERE column_type = 'VARCHAR' AND column_name <> 'source_file'
),
cells AS (
    SELECT
        column_name,
        cell,
        CASE
            WHEN cell IS NULL THEN 'null'
            WHEN regexp_full_match(cell, '[\pZ\t-\r\x85]*') THEN 'blank'
            WHEN cell IN ('nan', 'NA', 'N/A', 'NULL') THEN 'marker'
            ELSE 'kept'
        END AS class
    FROM shifts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        outlet_name, outlet_type, address, town, postal_code, agency, operating_days, notes, shift,
        shift_date, planned_seller, start_time, end_time, absence_code, substitute_seller, segment
    ))
)
SELECT
    column_name,
    count(*) FILTER (class = 'null') AS null_cells,
    count(*) FILTER (class = 'blank') AS blank_cells,
    count(*) FILTER (class = 'marker') AS marker_cells,
    count(*) FILTER (class = 'kept') AS kept_cells,
    count(*) FILTER (class = 'kept' AND cell LIKE '%nan%') AS contains_nan,
    count(*) FILTER (class = 'kept' AND cell LIKE '%.0') AS float_suffix,
    count(*) FILTER (class = 'kept' AND cell LIKE '%.0_%') AS inner_point_zero
FROM names LEFT JOIN cells USING (column_name)
GROUP BY ALL
