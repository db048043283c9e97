-- Common table expressions that the other statements build on.
shift_values AS (
    SELECT
        row_id, source_file, source_row, slot, received_at, outlet_code, footfall,
        CASE WHEN isfinite(area_m2) THEN area_m2 END AS area_m2,
        CASE WHEN isfinite(balance) THEN balance END AS balance,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (
                row_id, source_file, source_row, slot, received_at,
                outlet_code, footfall, area_m2, balance
            )),
            '^([\pZ\t-\r\x85]*|nan|NA|N/A|NULL)$', ''
        ), '')
    FROM shifts
),
dated_shifts AS (
    SELECT * REPLACE (
        regexp_replace(planned_seller, '\.0$', '') AS planned_seller,
        regexp_replace(substitute_seller, '\.0$', '') AS substitute_seller,
        CASE
            WHEN regexp_full_match(shift_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
                AND shift_date NOT LIKE '0000%'
            THEN try_cast(left(shift_date, 10) AS DATE)
        END AS shift_date
    )
    FROM shift_values
),
clean_shifts AS (
    SELECT
        *,
        'LMXJVSD'[isodow(shift_date)] AS weekday_letter,
        coalesce(contains(operating_days, weekday_letter), false)::INTEGER AS is_required,
        date_trunc('week', shift_date)::DATE AS week_start,
        substitute_seller IS NULL AND (planned_seller IS NULL OR absence_code IS NOT NULL)
            AS is_unstaffed,
        coalesce(substitute_seller, CASE WHEN absence_code IS NULL THEN planned_seller END)
            AS worker
    FROM dated_shifts
),
required_rows AS (
    SELECT * FROM clean_shifts WHERE is_required = 1
),
enriched_shifts AS (
    SELECT
        row_id, source_file, source_row, slot, outlet_code, outlet_name, outlet_type, address,
        town, postal_code, agency, operating_days, area_m2, footfall, balance, notes, shift,
        shift_date, planned_seller, start_time, end_time, absence_code, substitute_seller,
        segment, weekday_letter, is_required,
        coalesce(outlet_code IN (SELECT outlet_code FROM assignments), false)::INTEGER
            AS is_assigned
    FROM clean_shifts
),
clean_assignments AS (
    SELECT
        source_file,
        outlet_code,
        CASE
            WHEN NOT regexp_full_match(seller_code, '[\pZ\t-\r\x85]*|nan|NA|N/A|NULL')
            THEN regexp_replace(seller_code, '\.0$', '')
        END AS seller_code
    FROM assignments
),
clean_sellers AS (
    SELECT * REPLACE (regexp_replace(seller_code, '\.0$', '') AS seller_code)
    FROM (
        SELECT
            row_id, source_file, source_row, received_at,
            nullif(regexp_replace(
                COLUMNS(* EXCLUDE (row_id, source_file, source_row, received_at)),
                '^([\pZ\t-\r\x85]*|nan|NA|N/A|NULL)$', ''
            ), '')
        FROM sellers
    )
)
