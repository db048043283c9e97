WITH names AS (
    SELECT
        unnest(['area_m2', 'footfall', 'balance', 'is_required', 'is_assigned']) AS name,
        unnest(range(1, 6)) AS place
),
pairs AS (
    SELECT scope, a.name AS column_x, b.name AS column_y, a.place AS at_x, b.place AS at_y
    FROM profile_scopes, names AS a, names AS b
    WHERE a.place < b.place
),
points AS (
    SELECT scope, column_x, column_y, numbers[at_x] AS x, numbers[at_y] AS y
    FROM pairs
    JOIN (
        SELECT scope, [area_m2, footfall, balance, is_required, is_assigned] AS numbers
        FROM scoped_shifts
    ) USING (scope)
    WHERE x IS NOT NULL AND y IS NOT NULL
),
ranked AS (
    SELECT
        *,
        (rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) / 2 AS rank_x,
        (rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y)) / 2 AS rank_y
    FROM points
    WINDOW pair AS (PARTITION BY scope, column_x, column_y)
)
SELECT
    scope, column_x, column_y,
    count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM pairs LEFT JOIN ranked USING (scope, column_x, column_y)
GROUP BY scope, column_x, column_y
