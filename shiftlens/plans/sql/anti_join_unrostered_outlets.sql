SELECT outlet_code, count(*) AS assignment_rows
FROM assignments
WHERE NOT EXISTS (FROM shifts WHERE outlet_code IS NOT DISTINCT FROM assignments.outlet_code)
GROUP BY ALL
