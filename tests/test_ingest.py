"""Tests for staging a drop folder: full loads, resuming after failure, and incremental loads."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from shiftlens.plans import data_folder, ingest
from shiftlens.plans.incremental import IncrementalIngest
from shiftlens.sources.csv_tables import read_csv, write_csv
from shiftlens.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.failures import INJECTED_FAILURE_MESSAGE, stop_while_writing
from tests.support.plain_readers import plain_workbooks, parse_numeric_columns
from tests.support.rows import read_stored_rows, write_files
from tests.support.workbook_files import (
    SELLER_SHEET,
    roster_line,
    weekly_sheets,
    workbook,
)

ONE_OUTLET = workbook(weekly_sheets(roster_line("1")))
ONE_UNPLANNED = workbook(
    weekly_sheets(roster_line("1.0"), roster_line("2", seller="nan"))
)
HALF_UNPLANNED_REPORT = [("A", 10, 20, 0.5, 10)]


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes files to the drop folder and returns the folder's path."""
    return lambda files: write_files(tmp_path / "drop folder", files)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "staged tables")


def test_stages_only_valid_top_level_workbooks(spark, drop, output_dir):
    names = ["a.xlsx", "_b.xlsx", "~$a.xlsx", "old/a.xlsx", "a.txt"]
    folder = drop({**dict.fromkeys(names, ONE_OUTLET), "empty.xlsx": b""})
    summary = ingest.ingest_directory(spark, folder, output_dir)

    assert collect_sorted_tuples(summary, "source_file", "table_name", "row_count") == [
        (file, table_name, row_count)
        for file in ("_b.xlsx", "a.xlsx")
        for table_name, row_count in (
            ("assignments", 1),
            ("sellers", 1),
            ("shifts", 13),
        )
    ]
    rejected = read_csv(spark, output_dir, "rejected_files")
    assert collect_sorted_tuples(rejected, "file_path", "status") == [
        ("empty.xlsx", "unreadable")
    ]


def test_blank_text_becomes_null_only_in_shifts(spark, drop, output_dir):
    sheets = weekly_sheets(roster_line("007", seller=" "))
    sheets[SELLER_SHEET] = [["Nombre", "Notas"], [" ", "NULL"]]
    ingest.stage_workbooks(spark, drop({"a.xlsx": workbook(sheets)}), output_dir)

    staged = ingest.read_staging(spark, output_dir)
    assert set(
        collect_sorted_tuples(staged["shifts"], "outlet_code", "planned_seller")
    ) == {("007", None)}
    assert collect_sorted_tuples(staged["sellers"], "seller_name", "notes") == [
        (" ", None)
    ]


def test_rerun_overwrites_previous_output(spark, drop, output_dir):
    ingest.ingest_directory(spark, drop({"a.xlsx": ONE_UNPLANNED}), output_dir)
    empty_roster = workbook(weekly_sheets())
    summary = ingest.ingest_directory(spark, drop({"a.xlsx": empty_roster}), output_dir)
    assert collect_sorted_tuples(summary.filter("table_name = 'shifts'")) == [
        ("a.xlsx", "shifts", 0, 0, 0)
    ]


def test_does_not_overwrite_unrelated_files_or_other_table_types(
    spark, drop, tmp_path, output_dir
):
    folder = drop({"a.xlsx": ONE_OUTLET})
    with pytest.raises(FileExistsError):
        ingest.stage_workbooks(
            spark, folder, write_files(tmp_path, {"shifts/keep.txt": "mine"})
        )
    assert (tmp_path / "shifts" / "keep.txt").exists()

    ingest.stage_workbooks(spark, folder, output_dir)
    with pytest.raises(FileExistsError):
        IncrementalIngest(spark, output_dir).run(folder)


def test_missing_input_folder_raises(spark, tmp_path, output_dir):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_directory(spark, str(tmp_path / "nowhere"), output_dir)


def test_resume_returns_same_report_without_rereading_workbooks(
    spark, drop, output_dir
):
    report = ingest.workbooks_to_coverage(
        spark, drop({"a.xlsx": ONE_UNPLANNED}), output_dir
    )
    assert collect_sorted_tuples(report) == HALF_UNPLANNED_REPORT

    resumed = ingest.workbooks_to_coverage(
        spark, drop({"a.xlsx": b""}), output_dir, resume=True
    )
    assert collect_sorted_tuples(resumed) == HALF_UNPLANNED_REPORT
    exported = read_csv(spark, output_dir, "enriched_shifts")
    assert set(collect_sorted_tuples(exported, "outlet_code", "is_assigned")) == {
        (1, 1),
        (2, 0),
    }


def test_partial_staging_is_not_visible_and_reruns_on_resume(spark, drop, output_dir):
    def fail_on_sellers(df, folder, name):
        if name == "sellers":
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return write_csv(df, folder, name)

    with pytest.raises(FileNotFoundError):
        ingest.read_staging(spark, output_dir)
    ingest.stage_workbooks(spark, drop({"a.xlsx": ONE_OUTLET}), output_dir)
    folder = drop({"a.xlsx": ONE_UNPLANNED})
    with mock.patch.object(ingest, "write_csv", fail_on_sellers), pytest.raises(
        RuntimeError
    ):
        ingest.stage_workbooks(spark, folder, output_dir)
    assert not ingest.staging_is_complete(spark, output_dir)
    assert ingest.read_staging(spark, output_dir)["shifts"].count() == 13

    report = ingest.workbooks_to_coverage(spark, folder, output_dir, resume=True)
    assert collect_sorted_tuples(report) == HALF_UNPLANNED_REPORT


def test_recomputation_after_cache_loss_reads_same_files(spark, drop, output_dir):
    def write_then_clear_cache_and_add_file(df, folder, name):
        release = write_csv(df, folder, name)
        spark.catalog.clearCache()
        drop({"late.xlsx": ONE_OUTLET})
        return release

    with mock.patch.object(ingest, "write_csv", write_then_clear_cache_and_add_file):
        summary = ingest.ingest_directory(
            spark, drop({"a.xlsx": ONE_OUTLET}), output_dir
        )
    assert collect_sorted_tuples(summary, "source_file", "row_count") == [
        ("a.xlsx", n) for n in (1, 1, 13)
    ]


def test_incremental_ingest_reads_only_new_file_names(spark, drop, output_dir):
    folder = drop({"a.xlsx": ONE_OUTLET, "b.xlsx": b""})
    IncrementalIngest(spark, output_dir).run(folder)
    # If the first two files were reprocessed, their statuses would swap.
    folder = drop({"a.xlsx": b"", "b.xlsx": ONE_OUTLET, "copy.xlsx": ONE_OUTLET})
    job = IncrementalIngest(spark, output_dir)
    job.run(folder)
    paths_before = sorted(Path(output_dir).rglob("*"))
    job.run(folder)

    assert sorted(Path(output_dir).rglob("*")) == paths_before
    assert collect_sorted_tuples(job.log().drop("reason")) == [
        ("a.xlsx", 1, "ok", 13, 1, 1),
        ("b.xlsx", 1, "unreadable", 0, 0, 0),
        ("copy.xlsx", 2, "ok", 13, 1, 1),
    ]


def test_failure_between_data_and_log_writes_causes_no_loss_or_duplicates(
    spark, drop, output_dir
):
    job = IncrementalIngest(spark, output_dir)
    job.run(drop({"a.xlsx": ONE_OUTLET}))
    with stop_while_writing("ingest_log"):
        job.run(drop({"b.xlsx": ONE_OUTLET}))
    assert job.table("shifts").count() == 13

    job.run(drop({"c.xlsx": ONE_OUTLET}))
    assert collect_sorted_tuples(job.log(), "file_path", "run_no", "shift_rows") == [
        ("a.xlsx", 1, 13),
        ("b.xlsx", 2, 13),
        ("c.xlsx", 2, 13),
    ]


def test_builds_typed_tables_with_row_ids_in_arrival_order(spark, data_dir, output_dir):
    data_folder.run_build_data_folder(spark, data_dir, output_dir)
    received_at_by_path = {
        row["file_path"]: row["received_at"]
        for row in read_stored_rows(data_dir, "workbooks")
    }
    for name in ("shifts", "assignments", "sellers"):
        df = read_table(spark, output_dir, name)
        expected = [
            {
                **parse_numeric_columns(row),
                "received_at": received_at_by_path[book.path],
            }
            for book in plain_workbooks(data_dir)
            for row in getattr(book, name)()
        ]
        assert_same_rows(df.drop("row_id"), expected)
        sort_columns = [
            "received_at",
            "source_file",
            "source_row",
            *{"slot"} & set(df.columns),
        ]
        row_ids = [
            row[-1] for row in collect_sorted_tuples(df, *sort_columns, "row_id")
        ]
        assert row_ids == sorted(set(row_ids))
