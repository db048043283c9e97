SELECT *
FROM comparable_sellers
QUALIFY 1 = row_number() OVER (
    PARTITION BY
        seller_code, seller_name, agency, town, contract_type, weekly_hours, hired_on,
        seller_status, can_travel, notes
    ORDER BY source_file, source_row, row_id
)
