"""Row fingerprints match for duplicate rows and differ for distinct rows."""

from __future__ import annotations

from shiftlens.profiling.rows import overview


def test_duplicate_detection_respects_null_positions_and_field_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
    ]
    df = spark.createDataFrame(rows, "first string, last string")
    summary = overview(df, df.columns).first()
    assert (summary.row_count, summary.missing_cells, summary.duplicate_rows) == (
        7,
        3,
        1,
    )
