WITH points AS (
    SELECT
        unnest(['area_m2', 'area_m2', 'footfall']) AS column_x,
        unnest(['footfall', 'balance', 'balance']) AS column_y,
        unnest([area_m2, area_m2, footfall]) AS x,
        unnest([footfall, balance, balance]) AS y
    FROM clean_shifts
),
ranged AS (
    SELECT
        *,
        min(x) OVER pair AS lo_x, max(x) OVER pair AS hi_x,
        min(y) OVER pair AS lo_y, max(y) OVER pair AS hi_y
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW pair AS (PARTITION BY column_x, column_y)
)
SELECT
    column_x,
    column_y,
    if(lo_x = hi_x, 0, least(floor(20 * (x - lo_x) / (hi_x - lo_x)), 19))::INTEGER AS bin_x,
    if(lo_y = hi_y, 0, least(floor(20 * (y - lo_y) / (hi_y - lo_y)), 19))::INTEGER AS bin_y,
    count(*) AS frequency
FROM ranged
GROUP BY ALL
