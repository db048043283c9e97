WITH stats AS (
    SELECT
        scope, column_name, data_type,
        sum(n) AS rows,
        count(cell)::DOUBLE AS different,
        sum(n) FILTER (cell IS NULL) / sum(n) AS missing_share,
        sum(n) FILTER (try_cast(cell AS DOUBLE) = 0) / sum(n) AS zero_share
    FROM cell_counts
    WHERE n > 0
    GROUP BY ALL
)
SELECT scope, column_name, 'constant' AS alert, different AS measure FROM stats WHERE different = 1
UNION ALL
SELECT scope, column_name, 'unique', different FROM stats WHERE different = rows
UNION ALL
SELECT scope, column_name, 'high_cardinality', different
FROM stats
WHERE data_type = 'string' AND different > 50
UNION ALL
SELECT scope, column_name, 'missing', missing_share FROM stats WHERE missing_share > 0.05
UNION ALL
SELECT scope, column_name, 'zeros', zero_share
FROM stats
WHERE data_type IN ('bigint', 'int', 'double') AND zero_share > 0.05
