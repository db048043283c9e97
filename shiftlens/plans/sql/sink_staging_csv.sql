WITH staged AS (
    SELECT
        source_file, 'shifts' AS table_name,
        [UNPACK(COLUMNS(* EXCLUDE (row_id, source_file, source_row, slot, received_at))::VARCHAR)]
            AS cells
    FROM (
        SELECT * REPLACE (
            replace(area_m2::VARCHAR, 'inf', 'Infinity') AS area_m2,
            replace(balance::VARCHAR, 'inf', 'Infinity') AS balance
        )
        FROM shifts
    )
    UNION ALL
    SELECT
        source_file, 'assignments',
        [UNPACK(COLUMNS(* EXCLUDE (row_id, source_file, source_row, received_at))::VARCHAR)]
    FROM assignments
    UNION ALL
    SELECT
        source_file, 'sellers',
        [UNPACK(COLUMNS(* EXCLUDE (row_id, source_file, source_row, received_at))::VARCHAR)]
    FROM sellers
)
SELECT
    source_file,
    table_name,
    count(*) AS row_count,
    sum(list_count(cells))::BIGINT AS filled_cells,
    coalesce(sum(length(array_to_string(cells, ''))), 0)::BIGINT AS text_length
FROM staged
GROUP BY ALL
