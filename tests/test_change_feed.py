"""The published table matches a full enrichment after every run, even across failures."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from shiftlens.plans.change_feed import ShiftFeed, refresh_dashboard
from shiftlens.plans.enrich import enrich_shifts
from shiftlens.sources import storage
from tests.support.compare import collect_sorted_tuples
from tests.support.failures import INJECTED_FAILURE_MESSAGE
from tests.support.rows import ARRIVAL, append_part_file, table

CHANGE = ("run_no", "change", "row_id", "is_assigned")


def make_weekly_rows(week: int, *outlets: int | None) -> list[dict]:
    file_metadata = {
        "source_file": f"{week}.xlsx",
        "received_at": ARRIVAL + timedelta(weeks=week),
    }
    return [{**file_metadata, "outlet_code": outlet} for outlet in outlets]


def tables(spark, shifts: list[dict], assignments: list[dict]):
    return table(spark, "shifts", shifts), table(spark, "assignments", assignments)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def test_feed_emits_new_shifts_and_updates_for_newly_assigned_outlets(spark, tmp_path):
    feed = ShiftFeed(spark, str(tmp_path))
    shifts = []
    assignments = []
    assert feed.table().isEmpty() and feed.last_run() == 0
    # The third batch is dated before the others, and the fourth adds a row to the first file.
    batches = [
        (make_weekly_rows(1, 1, 2, 2, 3, None), make_weekly_rows(1, 1, None)),
        (make_weekly_rows(2, 2), make_weekly_rows(2, 1, 2, 2, None)),
        ([], make_weekly_rows(0, 2, 3)),
        (make_weekly_rows(1, 4), []),
    ]
    for new_shifts, new_assignments in batches:
        mtimes_before = get_file_mtimes(tmp_path)
        shifts = shifts + new_shifts
        assignments = assignments + new_assignments
        inputs = tables(spark, shifts, assignments)
        assert feed.run(*inputs)
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        assert collect_sorted_tuples(feed.table()) == collect_sorted_tuples(
            enrich_shifts(*inputs).drop("received_at")
        )

    first_snapshot = [(0, 1), (1, 0), (2, 0), (3, 0), (4, 0)]
    assert collect_sorted_tuples(feed.changes(), *CHANGE) == [
        *((1, "added", *row) for row in first_snapshot),
        (2, "added", 5, 1),
        (2, "updated", 1, 1),
        (2, "updated", 2, 1),
        (3, "updated", 3, 1),
        (4, "added", 6, 0),
    ]
    assert (
        collect_sorted_tuples(feed.table(as_of=1), "row_id", "is_assigned")
        == first_snapshot
    )
    shift_intake = feed.intake().filter("table_name = 'shifts'")
    assert collect_sorted_tuples(
        shift_intake, "run_no", "source_file", "row_count"
    ) == [
        (1, "1.xlsx", 5),
        (2, "2.xlsx", 1),
        (4, "1.xlsx", 6),
    ]


def test_runs_are_atomic_and_idempotent(spark, tmp_path):
    def fail_on_publish(spark, folder, name, text, add_marker=storage.add_marker):
        if name.startswith("published"):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        add_marker(spark, folder, name, text)

    feed = ShiftFeed(spark, str(tmp_path))
    first_inputs = tables(spark, make_weekly_rows(1, 1), [])
    second_inputs = tables(
        spark, make_weekly_rows(1, 1) + make_weekly_rows(2, 1), make_weekly_rows(2, 1)
    )
    feed.run(*first_inputs)
    with mock.patch.object(storage, "add_marker", fail_on_publish), pytest.raises(
        RuntimeError
    ):
        feed.run(*second_inputs)
    assert collect_sorted_tuples(feed.table(), "row_id", "is_assigned") == [(0, 0)]

    assert ShiftFeed(spark, str(tmp_path)).run(*second_inputs)
    mtimes_before = get_file_mtimes(tmp_path)
    assert not feed.run(*second_inputs) and not feed.run(*first_inputs, run_no=1)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_tuples(feed.changes(after=1), *CHANGE) == [
        (2, "added", 1, 1),
        (2, "updated", 0, 1),
    ]


def test_refresh_dashboard_returns_only_new_changes(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    append_part_file(input_dir, "shifts", make_weekly_rows(1, 7))
    append_part_file(input_dir, "assignments", [])
    assert collect_sorted_tuples(
        refresh_dashboard(spark, str(input_dir), output_dir), *CHANGE
    ) == [(1, "added", 0, 0)]
    assert refresh_dashboard(spark, str(input_dir), output_dir).isEmpty()
