SELECT
    coalesce(sum(unplanned), 0)::BIGINT AS unplanned,
    coalesce(sum(total), 0)::BIGINT AS total,
    coalesce(sum(planned), 0)::BIGINT AS planned
FROM segment_coverage
WHERE unplanned > 0
