SELECT column_name, n, mean, stddev, min_value, p25, p50, p75, max_value
FROM numeric_summaries
WHERE scope = 'all'
