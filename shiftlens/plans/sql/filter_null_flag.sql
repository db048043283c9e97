SELECT
    count(*) AS row_count,
    count(*) - count(is_required) AS null_required,
    count(*) - count(is_assigned) AS null_assigned
FROM enriched_shifts
