WITH weekly AS (
    SELECT
        *,
        try_cast(replace(regexp_extract(source_file, '\d{4}_\d\d_\d\d'), '_', '-') AS DATE) AS week,
        [contract_type, weekly_hours, seller_status] AS details
    FROM clean_sellers
    WHERE seller_code IS NOT NULL AND week IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY seller_code, week ORDER BY received_at DESC, row_id DESC
    )
),
changes AS (
    SELECT *
    FROM weekly
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY seller_code ORDER BY week)
)
SELECT
    seller_code,
    (row_number() OVER timeline)::INTEGER AS version_no,
    week AS valid_from,
    lead(week) OVER timeline AS valid_to,
    contract_type, weekly_hours, seller_status
FROM changes
WINDOW timeline AS (PARTITION BY seller_code ORDER BY week)
