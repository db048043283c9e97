WITH gaps AS (
    SELECT list_filter(
        [
            'outlet_code', 'outlet_name', 'outlet_type', 'address', 'town', 'postal_code', 'agency',
            'operating_days', 'area_m2', 'footfall', 'balance', 'notes', 'shift', 'shift_date',
            'planned_seller', 'start_time', 'end_time', 'absence_code', 'substitute_seller',
            'segment'
        ],
        lambda name: list_contains(null_columns, name)
    ) AS names
    FROM (
        SELECT list(column_name) FILTER (cell IS NULL) AS null_columns
        FROM scoped_cells
        WHERE scope = 'all'
        GROUP BY row_id
    )
)
SELECT
    if(len(names) = 0, 'none', array_to_string(names, ',')) AS pattern,
    len(names)::INTEGER AS missing_columns,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS share
FROM gaps
GROUP BY names
