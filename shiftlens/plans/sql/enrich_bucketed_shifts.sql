SELECT * FROM enriched_shifts
