SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, cell)::INTEGER AS position,
    cell AS value_text,
    n AS frequency,
    n / sum(n) OVER (PARTITION BY column_name) AS share
FROM cell_counts
WHERE scope = 'all' AND cell IS NOT NULL
QUALIFY position <= 10
