"""Staged and exported shifts are compressed to a fraction of their raw text size."""

from __future__ import annotations

from pathlib import Path

import pytest

from shiftlens.plans import export, ingest
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import write_tables

SHIFTS = 2000
NOTE = "The same remark stands on every shift of a roster line."
TEXT_BYTES = SHIFTS * len(NOTE)


@pytest.fixture(scope="module")
def roster_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("roster"), shifts=[{"notes": NOTE}] * SHIFTS
    )


def stored_bytes(folder: Path) -> int:
    return sum(part_file.stat().st_size for part_file in folder.rglob("part-*"))


def test_staged_tables_are_compressed(spark, roster_dir, tmp_path):
    summary = ingest.run_sink_staging_csv(spark, roster_dir, str(tmp_path))
    assert collect_sorted_tuples(summary, "table_name", "row_count") == [
        ("shifts", SHIFTS)
    ]
    assert 0 < stored_bytes(tmp_path) < TEXT_BYTES / 5


def test_compressed_and_uncompressed_exports_return_same_rows(
    spark, roster_dir, tmp_path
):
    compressed_dir = tmp_path / "small"
    uncompressed_dir = tmp_path / "plain"
    rows = collect_sorted_tuples(
        export.run_export_enriched_csv(spark, roster_dir, str(compressed_dir), "sized")
    )
    uncompressed_df = export.run_export_enriched_csv(
        spark, roster_dir, str(uncompressed_dir), "sized", "none"
    )
    assert len(rows) == SHIFTS and collect_sorted_tuples(uncompressed_df) == rows
    assert (
        0
        < 5 * stored_bytes(compressed_dir)
        < TEXT_BYTES
        < stored_bytes(uncompressed_dir)
    )


def test_control_totals_do_not_depend_on_compression(spark, roster_dir, tmp_path):
    compressed_dir = tmp_path / "small"
    uncompressed_dir = tmp_path / "plain"
    for totals in (
        export.run_sink_enriched_csv(spark, roster_dir, str(compressed_dir)),
        export.run_sink_enriched_csv(spark, roster_dir, str(uncompressed_dir), "none"),
    ):
        assert collect_sorted_tuples(totals, "shifts", "required_shifts") == [
            (SHIFTS, SHIFTS)
        ]
    assert (
        0
        < 5 * stored_bytes(compressed_dir)
        < TEXT_BYTES
        < stored_bytes(uncompressed_dir)
    )
