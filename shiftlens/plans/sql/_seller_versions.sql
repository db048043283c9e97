-- Seller rows as they are compared for repeats: markers are null, but blank text is a value.
comparable_sellers AS (
    SELECT * REPLACE (regexp_replace(seller_code, '\.0$', '') AS seller_code)
    FROM (
        SELECT
            row_id, source_file, source_row,
            nullif(nullif(nullif(nullif(
                COLUMNS(* EXCLUDE (row_id, source_file, source_row, received_at)),
            'nan'), 'NA'), 'N/A'), 'NULL')
        FROM sellers
    )
)
