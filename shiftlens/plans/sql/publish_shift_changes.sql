WITH arrivals AS (
    SELECT
        *,
        1 + (received_at >= TIMESTAMP '2022-03-21')::INTEGER
            + (received_at >= TIMESTAMP '2022-04-25')::INTEGER AS run_no
    FROM (
        SELECT row_id, NULL AS outlet_code, received_at FROM shifts
        UNION ALL
        SELECT NULL, outlet_code, received_at FROM assignments
    )
),
timed AS (
    SELECT e.*, arrivals.run_no AS added_in, assigned_in
    FROM enriched_shifts AS e
    JOIN arrivals USING (row_id)
    LEFT JOIN (
        SELECT outlet_code, min(run_no) AS assigned_in FROM arrivals GROUP BY outlet_code
    ) AS outlets ON outlets.outlet_code = e.outlet_code
)
SELECT
    added_in AS run_no,
    'added' AS change,
    * EXCLUDE (added_in, assigned_in)
        REPLACE (coalesce(assigned_in <= added_in, false)::INTEGER AS is_assigned)
FROM timed
UNION ALL
SELECT assigned_in, 'updated', * EXCLUDE (added_in, assigned_in)
FROM timed
WHERE assigned_in > added_in
