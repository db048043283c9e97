SELECT *
FROM (
    SELECT count(COLUMNS(* EXCLUDE (row_id, source_file, source_row, slot)))
    FROM enriched_shifts
    WHERE is_required = 1 AND planned_seller IS NULL
)
UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
