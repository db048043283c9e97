SELECT
    source_file,
    count(*) AS shifts,
    sum(is_required)::BIGINT AS required_shifts,
    sum(is_assigned)::BIGINT AS assigned_shifts
FROM enriched_shifts
GROUP BY ALL
