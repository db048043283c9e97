WITH typed AS (
    SELECT
        *,
        CASE WHEN data_type IN ('bigint', 'int') THEN try_cast(cell AS BIGINT) END AS whole,
        CASE WHEN data_type = 'double' THEN try_cast(cell AS DOUBLE) END AS real_number,
        CASE WHEN data_type = 'string' THEN length(cell)::INTEGER END AS size
    FROM cell_counts
)
SELECT
    scope,
    column_name,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS missing,
    missing / nullif(sum(n), 0) AS missing_share,
    count(cell) AS distinct_values,
    count(cell) / sum(n) FILTER (cell IS NOT NULL) AS distinct_share,
    first(cell ORDER BY whole, real_number, cell) FILTER (cell IS NOT NULL) AS min_value,
    last(cell ORDER BY whole, real_number, cell) FILTER (cell IS NOT NULL) AS max_value,
    min(size) AS min_length,
    sum(size * n) / sum(n) FILTER (cell IS NOT NULL) AS mean_length,
    max(size) AS max_length
FROM typed
GROUP BY scope, column_name
