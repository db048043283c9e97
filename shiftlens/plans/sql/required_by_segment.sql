SELECT segment, total FROM segment_coverage
