SELECT segment, count(*) AS shifts, (sum(count(*)) OVER ())::BIGINT AS all_segments
FROM clean_shifts
WHERE segment IS NOT NULL
GROUP BY segment
