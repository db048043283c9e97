WITH versions AS (
    SELECT *
    FROM clean_shifts
    WHERE outlet_code IS NOT NULL AND shift IS NOT NULL AND shift_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY outlet_code, shift, shift_date, source_file)
)
SELECT
    outlet_code, shift, shift_date, field_name,
    first(field ORDER BY received_at, row_id) AS old_value,
    last(field ORDER BY received_at, row_id) AS new_value,
    first(source_file ORDER BY received_at, row_id) AS old_file,
    last(source_file ORDER BY received_at, row_id) AS new_file
FROM versions UNPIVOT INCLUDE NULLS (field FOR field_name IN (
    planned_seller, start_time, end_time, absence_code, substitute_seller, segment
))
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
