SELECT segment, unplanned, total FROM segment_coverage WHERE unplanned > 0
