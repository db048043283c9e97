SELECT * FROM numeric_summaries
