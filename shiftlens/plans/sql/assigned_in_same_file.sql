SELECT
    *,
    EXISTS (FROM assignments WHERE outlet_code = listed.outlet_code)::INTEGER AS assigned_ever,
    EXISTS (
        FROM assignments WHERE outlet_code = listed.outlet_code AND source_file = listed.source_file
    )::INTEGER AS assigned_in_file
FROM (SELECT source_file, outlet_code, count(*) AS shift_rows FROM shifts GROUP BY ALL) AS listed
