SELECT segment, unplanned, total, planned FROM segment_coverage
