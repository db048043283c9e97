SELECT * FROM segment_coverage WHERE unplanned > 0
