SELECT
    count(*) AS row_count,
    count(*) FILTER (flag = 1) AS assigned,
    count(*) FILTER (flag = 0) AS unassigned,
    count(*) - count(flag) AS null_flags,
    avg(flag) AS mean,
    stddev_samp(flag) AS stddev,
    min(flag) AS min_value,
    quantile_cont(flag, 0.25) AS p25,
    quantile_cont(flag, 0.5) AS p50,
    quantile_cont(flag, 0.75) AS p75,
    max(flag) AS max_value
FROM (SELECT is_assigned::DOUBLE AS flag FROM enriched_shifts)
