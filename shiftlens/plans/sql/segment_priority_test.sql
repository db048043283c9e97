WITH segments AS (
    SELECT
        segment,
        count(*) AS required_shifts,
        count(*) - count(planned_seller) AS unplanned,
        sum(count(*) - count(planned_seller)) OVER () / sum(count(*)) OVER () AS p
    FROM required_rows
    WHERE segment IS NOT NULL
    GROUP BY segment
),
scored AS (
    SELECT
        * EXCLUDE (p),
        p * required_shifts AS expected,
        (unplanned - expected) / nullif(sqrt(required_shifts * p * (1 - p)), 0) AS z_score
    FROM segments
)
SELECT *, sum(z_score ** 2) OVER () AS chi_square, (count(*) OVER () - 1)::INTEGER AS degrees
FROM scored
