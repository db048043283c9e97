WITH weeks AS (
    SELECT
        segment,
        week_start,
        count(*) AS required_shifts,
        count(*) FILTER (planned_seller IS NULL) AS unplanned,
        unplanned / required_shifts AS unplanned_ratio
    FROM required_rows
    GROUP BY segment, week_start
)
SELECT
    this.*,
    max(other.unplanned_ratio) FILTER (other.week_start = this.week_start - 7) AS previous_ratio,
    sum(other.unplanned) / sum(other.required_shifts) AS four_week_ratio
FROM weeks AS this
JOIN weeks AS other
    ON other.segment IS NOT DISTINCT FROM this.segment
    AND other.week_start BETWEEN this.week_start - 21 AND this.week_start
GROUP BY ALL
