SELECT
    row_id,
    nullif(regexp_replace(
        COLUMNS(* EXCLUDE (
            row_id, source_file, source_row, slot, received_at,
            outlet_code, area_m2, footfall, balance
        )),
        '(?s)^([\pZ\t-\r\x85]*|.*nan.*)$', ''
    ), '')
FROM shifts
