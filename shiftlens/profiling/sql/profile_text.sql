WITH texts AS (
    SELECT column_name, cell, n FROM cell_counts WHERE scope = 'all' AND data_type = 'string'
),
tokens AS (
    SELECT *, 'character' AS kind, unnest(regexp_extract_all(cell, '(?s).')) AS token FROM texts
    UNION ALL
    SELECT *, 'word', unnest(regexp_extract_all(cell, '[^\pZ\t-\r\x85]+')) FROM texts
)
SELECT
    column_name,
    kind,
    token,
    sum(n * times)::BIGINT AS frequency,
    sum(n)::BIGINT AS row_count,
    frequency / sum(frequency) OVER (PARTITION BY column_name, kind) AS share
FROM (SELECT *, count(*) AS times FROM tokens GROUP BY ALL)
GROUP BY column_name, kind, token
