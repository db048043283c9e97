WITH per_file AS (
    SELECT
        source_file,
        avg((COLUMNS(['outlet_code', 'operating_days', 'shift_date', 'planned_seller', 'segment'])
            IS NULL)::DOUBLE)
    FROM clean_shifts
    GROUP BY source_file
)
SELECT
    *,
    median(missing_share) OVER (PARTITION BY column_name) AS median_share,
    missing_share - median_share > 0.3::DOUBLE AS is_outlier
FROM per_file UNPIVOT (missing_share FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
