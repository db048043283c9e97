WITH counts AS (
    SELECT is_assigned, column_name, cell, count(*) AS n
    FROM enriched_shifts
    UNPIVOT (cell FOR column_name IN (absence_code, planned_seller, substitute_seller, segment))
    GROUP BY ALL
)
SELECT
    is_assigned,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS non_null,
    count(cell) AS distinct_values,
    first(cell ORDER BY n DESC, cell) AS top_value,
    max(n) AS top_count
FROM (
    SELECT *, unnest(['absence_code', 'planned_seller', 'substitute_seller', 'segment'])
    FROM unnest([0, 1])
) AS wanted (is_assigned, column_name)
LEFT JOIN counts USING (is_assigned, column_name)
GROUP BY ALL
