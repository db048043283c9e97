SELECT row_id, outlet_code, is_assigned FROM enriched_shifts
