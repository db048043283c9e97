SELECT
    'shifts' AS table_name,
    count(*) AS row_count,
    (SELECT count(*)::INTEGER FROM (DESCRIBE shifts)) AS column_count
FROM shifts
UNION ALL
SELECT 'assignments', count(*), (SELECT count(*)::INTEGER FROM (DESCRIBE assignments))
FROM assignments
UNION ALL
SELECT 'sellers', count(*), (SELECT count(*)::INTEGER FROM (DESCRIBE sellers))
FROM sellers
