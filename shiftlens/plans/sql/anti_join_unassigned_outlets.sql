SELECT outlet_code, count(*) AS shift_rows
FROM shifts
WHERE NOT EXISTS (FROM assignments WHERE outlet_code IS NOT DISTINCT FROM shifts.outlet_code)
GROUP BY ALL
