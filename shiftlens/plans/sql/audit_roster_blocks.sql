SELECT
    *,
    try_cast(replace(regexp_extract(source_file, '\d{4}_\d\d_\d\d'), '_', '-') AS DATE) + slot // 2
        AS expected_date,
    coalesce(starts_with(date_text, expected_date::VARCHAR), false) AS date_ok,
    slot < 13 AS is_read,
    (
        SELECT count(*)
        FROM grid_rows AS line
        WHERE line.source_file = block.source_file
            AND row_no >= 2
            AND NOT regexp_full_match(cells[13 + 8 * slot], '[\pZ\t-\r\x85]*|nan|NA|N/A|NULL')
    ) AS planned_lines
FROM grid_blocks AS block
