WITH cells AS (
    SELECT *, min(x) OVER by_column AS lo, max(x) OVER by_column AS hi
    FROM (SELECT area_m2, footfall::DOUBLE AS footfall, balance FROM clean_shifts)
    UNPIVOT (x FOR column_name IN (area_m2, footfall, balance))
    WINDOW by_column AS (PARTITION BY column_name)
),
counts AS (
    SELECT
        column_name,
        if(lo = hi, 0, least(floor(50 * (x - lo) / (hi - lo)), 49)) AS bin,
        count(*) AS n
    FROM cells
    GROUP BY ALL
),
bins AS (
    SELECT *, unnest(range(if(lo = hi, 1, 50)))::INTEGER AS bin
    FROM (SELECT DISTINCT column_name, lo, hi FROM cells)
)
SELECT
    column_name,
    bins.bin,
    lo + bins.bin * (hi - lo) / 50 AS lower_edge,
    lo + (bins.bin + 1) * (hi - lo) / 50 AS upper_edge,
    coalesce(n, 0) AS frequency
FROM bins LEFT JOIN counts USING (column_name, bin)
