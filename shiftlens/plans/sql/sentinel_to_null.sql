SELECT
    row_id,
    nullif(nullif(nullif(nullif(
        COLUMNS(['planned_seller', 'absence_code', 'substitute_seller']),
    'nan'), 'NA'), 'N/A'), 'NULL')
FROM shifts
