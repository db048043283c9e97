WITH repeated AS (
    SELECT
        * EXCLUDE (row_id, source_file, source_row, slot),
        min(row_id) AS first_row_id,
        count(*) AS copies,
        count(DISTINCT source_file) AS files
    FROM enriched_shifts
    GROUP BY ALL
    HAVING copies > 1
)
SELECT
    row_number() OVER (ORDER BY copies DESC, first_row_id)::INTEGER AS position,
    first_row_id, copies, files, outlet_code, outlet_name, shift, shift_date, planned_seller
FROM repeated
QUALIFY position <= 20
