WITH sides AS (
    SELECT
        'shifts' AS side,
        outlet_code,
        EXISTS (FROM assignments WHERE outlet_code IS NOT DISTINCT FROM shifts.outlet_code) AS hit
    FROM shifts
    UNION ALL
    SELECT
        'assignments',
        outlet_code,
        EXISTS (FROM shifts WHERE outlet_code IS NOT DISTINCT FROM assignments.outlet_code)
    FROM assignments
),
counts AS (
    SELECT scope, coalesce(outlet_code::VARCHAR, 'nan') AS code, count(*) AS n
    FROM (SELECT *, unnest([side, side || if(hit, '_matched', '_unmatched')]) AS scope FROM sides)
    GROUP BY ALL
)
SELECT
    scope,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    count(code) AS distinct_outlets,
    first(code ORDER BY n DESC, code) AS top_outlet,
    max(n) AS top_count
FROM unnest(
    ['shifts', 'shifts_matched', 'shifts_unmatched', 'assignments', 'assignments_unmatched']
) AS wanted (scope)
LEFT JOIN counts USING (scope)
GROUP BY scope
