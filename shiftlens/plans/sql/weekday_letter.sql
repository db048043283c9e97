SELECT row_id, shift_date, weekday_letter FROM enriched_shifts
