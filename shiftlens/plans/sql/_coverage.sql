-- The coverage counts of every segment, fully planned ones included.
segment_coverage AS (
    SELECT
        segment,
        count(*) FILTER (planned_seller IS NULL) AS unplanned,
        count(outlet_code) AS total,
        unplanned / nullif(total, 0) AS unplanned_ratio,
        total - unplanned AS planned
    FROM required_rows
    WHERE segment IS NOT NULL
    GROUP BY segment
)
