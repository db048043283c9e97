SELECT * EXCLUDE (scope) FROM text_summaries WHERE scope = 'all'
