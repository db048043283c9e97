WITH outlets AS (
    SELECT
        agency, outlet_code,
        count(*) AS required_shifts,
        count(*) FILTER (is_unstaffed) AS unstaffed
    FROM required_rows SEMI JOIN assignments USING (outlet_code)
    WHERE agency IS NOT NULL
    GROUP BY ALL
)
SELECT
    agency,
    row_number() OVER (
        PARTITION BY agency ORDER BY unstaffed DESC, required_shifts, outlet_code
    )::INTEGER AS position,
    outlet_code, required_shifts, unstaffed,
    unstaffed / required_shifts AS unstaffed_ratio
FROM outlets
WHERE unstaffed > 0
QUALIFY position <= 5
