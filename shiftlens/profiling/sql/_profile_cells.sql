-- The enriched shifts per scope, and the count of every value of every data column in them.
profile_scopes AS (
    SELECT unnest(['all', 'assigned', 'required']) AS scope
),
scoped_shifts AS (
    SELECT * EXCLUDE (source_file, source_row, slot)
    FROM profile_scopes
    JOIN enriched_shifts
        ON scope = 'all'
        OR (scope = 'assigned' AND is_assigned = 1)
        OR (scope = 'required' AND is_required = 1)
),
data_columns AS (
    SELECT
        unnest([
            'outlet_name', 'outlet_type', 'address', 'town', 'postal_code', 'agency',
            'operating_days', 'notes', 'shift', 'planned_seller', 'start_time', 'end_time',
            'absence_code', 'substitute_seller', 'segment', 'weekday_letter'
        ]) AS column_name,
        'string' AS data_type
    UNION ALL SELECT unnest(['outlet_code', 'footfall']), 'bigint'
    UNION ALL SELECT unnest(['area_m2', 'balance']), 'double'
    UNION ALL SELECT unnest(['is_required', 'is_assigned']), 'int'
    UNION ALL SELECT 'shift_date', 'date'
),
scoped_cells AS (
    SELECT *
    FROM (SELECT scope, row_id, COLUMNS(* EXCLUDE (scope, row_id))::VARCHAR FROM scoped_shifts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (scope, row_id))))
),
cell_counts AS (
    SELECT scope, column_name, data_type, cell, count(row_id) AS n
    FROM (SELECT * FROM profile_scopes, data_columns)
    LEFT JOIN scoped_cells USING (scope, column_name)
    GROUP BY ALL
),
text_summaries AS (
    SELECT
        scope, column_name, data_type,
        coalesce(sum(nulls), 0)::BIGINT AS missing,
        sum(rows)::BIGINT AS row_count,
        count(*) FILTER (rows > 0) AS distinct_values,
        first(text ORDER BY rows DESC, text) FILTER (rows > 0) AS top_value,
        nullif(max(rows), 0)::BIGINT AS top_count
    FROM (
        SELECT
            scope, column_name, data_type,
            coalesce(cell, 'nan') AS text,
            sum(n) AS rows,
            sum(n) FILTER (cell IS NULL) AS nulls
        FROM cell_counts
        GROUP BY ALL
    )
    GROUP BY ALL
),
numeric_summaries AS (
    SELECT
        scope,
        column_name,
        count(x) AS n,
        count(*) FILTER (x = 0) AS zeros,
        count(*) FILTER (x < 0) AS negatives,
        avg(x) AS mean,
        stddev_samp(x) AS stddev,
        min(x) AS min_value,
        quantile_cont(x, 0.05) AS p05,
        quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75,
        quantile_cont(x, 0.95) AS p95,
        max(x) AS max_value,
        p75 - p25 AS iqr,
        CASE WHEN min(x) < max(x) THEN skewness(x) END AS skewness,
        CASE WHEN min(x) < max(x) THEN kurtosis(x) END AS kurtosis
    FROM (
        SELECT scope, unnest(['area_m2', 'footfall', 'balance', 'is_required', 'is_assigned'])
        FROM profile_scopes
    ) AS wanted (scope, column_name)
    LEFT JOIN (SELECT *, try_cast(cell AS DOUBLE) AS x FROM scoped_cells) USING (scope, column_name)
    GROUP BY scope, column_name
),
scope_overviews AS (
    SELECT
        scope, row_count, 23 AS column_count, missing_cells,
        missing_cells / nullif(row_count * 23, 0) AS missing_share,
        row_count - different_rows AS duplicate_rows,
        duplicate_rows / nullif(row_count, 0) AS duplicate_share
    FROM (
        SELECT
            scope,
            (SELECT count(*) FROM scoped_shifts WHERE scope = this.scope) AS row_count,
            (SELECT count(*) FROM scoped_cells WHERE scope = this.scope AND cell IS NULL)
                AS missing_cells,
            (
                SELECT count(*)
                FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM scoped_shifts)
                WHERE scope = this.scope
            ) AS different_rows
        FROM profile_scopes AS this
    )
)
