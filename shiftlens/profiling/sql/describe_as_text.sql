SELECT * EXCLUDE (data_type, missing) FROM text_summaries
