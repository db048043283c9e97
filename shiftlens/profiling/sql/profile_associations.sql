WITH names AS (
    SELECT
        unnest([
            'outlet_type', 'agency', 'operating_days', 'shift', 'absence_code', 'segment',
            'weekday_letter', 'is_assigned'
        ]) AS name,
        unnest(range(1, 9)) AS place
),
pairs AS (
    SELECT a.name AS column_x, b.name AS column_y, a.place AS at_x, b.place AS at_y
    FROM names AS a, names AS b
    WHERE a.place < b.place
),
observed AS (
    SELECT column_x, column_y, levels[at_x] AS x, levels[at_y] AS y, count(*) AS seen
    FROM pairs, (
        SELECT [
            outlet_type, agency, operating_days, shift, absence_code, segment, weekday_letter,
            is_assigned::VARCHAR
        ] AS levels
        FROM enriched_shifts
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
),
full_table AS (
    SELECT column_x, column_y, x, y, coalesce(seen, 0) AS found, n_x * n_y / n_all AS expected
    FROM (SELECT column_x, column_y, x, sum(seen) AS n_x FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT column_x, column_y, y, sum(seen) AS n_y FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT column_x, column_y, sum(seen) AS n_all FROM observed GROUP BY ALL)
    NATURAL LEFT JOIN observed
),
tests AS (
    SELECT
        column_x, column_y,
        coalesce(sum(found), 0)::BIGINT AS n,
        count(DISTINCT x) AS levels_x,
        count(DISTINCT y) AS levels_y,
        if(least(levels_x, levels_y) > 1, fsum((found - expected) ** 2 / expected), NULL) AS chi
    FROM pairs LEFT JOIN full_table USING (column_x, column_y)
    GROUP BY column_x, column_y
)
SELECT
    * EXCLUDE (chi),
    round(chi, 6) AS chi_square,
    round(sqrt(chi / (n * (least(levels_x, levels_y) - 1))), 6) AS cramers_v
FROM tests
