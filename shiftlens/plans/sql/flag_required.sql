SELECT row_id, operating_days, weekday_letter, is_required FROM enriched_shifts
