SELECT segment, unplanned, total, unplanned_ratio FROM segment_coverage
