-- The blocks, lines and shifts of the decoded roster sheets. DuckDB's lists count from 1.
grid_rows AS (
    SELECT DISTINCT * FROM sheet_rows WHERE sheet = 'MAESTRO PUNTO VENTA'
),
grid_blocks AS (
    SELECT
        source_file,
        slot::INTEGER AS slot,
        list_filter(top.cells[:14 + 8 * slot], lambda cell: cell <> '')[-1] AS shift,
        list_filter(top.cells[:15 + 8 * slot], lambda cell: cell <> '')[-1] AS date_text
    FROM (
        SELECT source_file, unnest(range((len(cells) - 12) // 8)) AS slot
        FROM grid_rows
        WHERE row_no = 1 AND len(cells) >= 116
    )
    JOIN grid_rows AS top USING (source_file)
    WHERE top.row_no = 0
),
grid_shifts AS (
    SELECT
        source_file, row_no - 2 AS source_row, slot,
        cells[1] AS outlet_code,
        cells[8] AS operating_days,
        shift,
        date_text AS shift_date,
        cells[13 + 8 * slot] AS planned_seller,
        cells[15 + 8 * slot] AS start_time,
        cells[16 + 8 * slot] AS end_time,
        cells[17 + 8 * slot] AS absence_code,
        cells[18 + 8 * slot] AS substitute_seller,
        cells[20 + 8 * slot] AS segment,
        received_at,
        cells
    FROM grid_rows JOIN grid_blocks USING (source_file)
    WHERE row_no >= 2 AND slot < 13
)
