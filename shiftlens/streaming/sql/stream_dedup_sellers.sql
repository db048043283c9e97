SELECT DISTINCT * EXCLUDE (row_id, source_file, source_row) FROM comparable_sellers
