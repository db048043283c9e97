WITH report AS (SELECT * FROM segment_coverage WHERE unplanned > 0)
SELECT
    (SELECT coalesce(sum(unplanned), 0)::BIGINT FROM report) AS unplanned,
    (SELECT coalesce(sum(total), 0)::BIGINT FROM report) AS total,
    (SELECT coalesce(sum(planned), 0)::BIGINT FROM report) AS planned,
    count(*) AS with_segment,
    count(*) FILTER (is_required = 0) AS not_required,
    count(*) FILTER (is_required = 1 AND report.total IS NULL) AS fully_planned,
    count(*) FILTER (is_required = 1 AND report.total IS NOT NULL AND outlet_code IS NULL)
        AS without_outlet
FROM clean_shifts LEFT JOIN report USING (segment)
WHERE segment IS NOT NULL
