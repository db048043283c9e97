WITH batch_values AS (
    SELECT
        source_file, source_row, slot, received_at,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (source_file, source_row, slot, received_at, cells)),
            '^([\pZ\t-\r\x85]*|nan|NA|N/A|NULL)$', ''
        ), '')
    FROM grid_shifts
),
versions AS (
    SELECT *, 'stored' AS origin FROM clean_shifts
    UNION ALL BY NAME
    SELECT
        * REPLACE (
            try_cast(regexp_extract(outlet_code, '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS outlet_code,
            try_cast(regexp_extract(
                shift_date, '^(\d{4}-\d\d-\d\d)( ([01]\d|2[0-3])(:[0-5]\d){2})?$', 1
            ) AS DATE) AS shift_date,
            regexp_replace(planned_seller, '\.0$', '') AS planned_seller,
            regexp_replace(substitute_seller, '\.0$', '') AS substitute_seller
        ),
        'batch' AS origin
    FROM batch_values
)
SELECT
    outlet_code, shift, shift_date, planned_seller, start_time, end_time, absence_code,
    substitute_seller, segment, source_file, source_row, origin
FROM versions
WHERE outlet_code IS NOT NULL AND shift IS NOT NULL AND shift_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY outlet_code, shift, shift_date
    ORDER BY received_at DESC, source_file DESC, source_row DESC, slot DESC, origin = 'batch' DESC
)
