SELECT segment, unplanned FROM segment_coverage WHERE unplanned > 0
