"""Streaming jobs match the batch results regardless of arrival order or mid-batch failures."""

from __future__ import annotations

import random
from unittest import mock

import pytest

from shiftlens.plans.enrich import load_assignments
from shiftlens.sources import batches
from shiftlens.sources.batches import BatchTable
from shiftlens.streaming.coverage import CurrentCoverage
from shiftlens.streaming.feeds import DropFolderFeed, stream_table
from shiftlens.streaming.first_seen import UncoveredAlerts
from shiftlens.streaming.ingest import (
    SheetRowIngest,
    WorkbookIngest,
    run_stream_ingest_workbooks,
)
from tests.support.compare import (
    assert_same_rows,
    collect_spec_rows,
    collect_sorted_tuples,
)
from tests.support.failures import stop_while_writing
from tests.support.plain_readers import clean_shift, read_reference_shifts
from tests.support.rows import MONDAY, append_part_file, read_stored_rows, write_files
from tests.support.workbook_files import (
    roster_header,
    roster_line,
    weekly_sheets,
    workbook,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to a source table and run a job until it has processed them."""

    def run(job, table_name, rows):
        append_part_file(tmp_path, table_name, rows)
        return job.catch_up(stream_table(spark, str(tmp_path), table_name))

    return run


@pytest.fixture
def feed_with_a_stop(feed, odd_dir):
    """Stream an edge-case table in three shuffled batches, injecting a failure in the second."""

    def run(job, table_name, failing_table):
        rows = read_stored_rows(odd_dir, table_name)
        random.Random(1).shuffle(rows)
        feed(job, table_name, rows[0::3])
        with stop_while_writing(failing_table):
            feed(job, table_name, rows[1::3])
        return feed(job, table_name, rows[2::3])

    return run


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def cleaned_workbook_shifts(data_dir: str, columns: list[str]) -> list[dict]:
    rows = (
        {**shift, **clean_shift(shift)} for shift in read_reference_shifts(data_dir)
    )
    return [{name: row[name] for name in columns} for row in rows]


@pytest.mark.usefixtures("no_broadcast")
def test_emits_alerts_exactly_once_across_restarts(
    spark, odd_dir, output_dir, feed_with_a_stop
):
    job = UncoveredAlerts(spark, output_dir, load_assignments(spark, odd_dir))
    result = feed_with_a_stop(job, "shifts", "alerts")
    assert_same_rows(result, collect_spec_rows("stream_uncovered_alerts", odd_dir))


def test_workbooks_are_staged_once_across_restarts(
    spark, odd_dir, output_dir, feed_with_a_stop
):
    result = feed_with_a_stop(WorkbookIngest(spark, output_dir), "workbooks", "shifts")
    assert_same_rows(result, cleaned_workbook_shifts(odd_dir, result.columns))


def test_streaming_ingest_returns_cleaned_shifts(spark, data_dir):
    result = run_stream_ingest_workbooks(spark, data_dir)
    assert_same_rows(result, cleaned_workbook_shifts(data_dir, result.columns))


def test_running_job_ingests_new_files_from_drop_folder(spark, tmp_path, output_dir):
    content = workbook(weekly_sheets(roster_line("1")))
    folder = write_files(
        tmp_path / "drop", {"previsión 1.xlsx": content, "old/a.xlsx": content}
    )
    write_files(
        tmp_path, {"b.xlsx": content, "~$b.xlsx": content, "cut.xlsx": content[:99]}
    )
    job = WorkbookIngest(spark, output_dir)
    source = DropFolderFeed(spark, folder, output_dir)
    query = job.start(source.stream(), every="100 milliseconds")
    try:
        source.poll()
        query.processAllAvailable()
        for file in tmp_path.glob("*.xlsx"):
            file.rename(tmp_path / "drop" / file.name)
        source.poll()
        query.processAllAvailable()
    finally:
        query.stop()

    counts_by_file = job.result().groupBy("source_file").count()
    assert collect_sorted_tuples(counts_by_file) == [
        ("b.xlsx", 13),
        ("previsión 1.xlsx", 13),
    ]
    assert collect_sorted_tuples(job.rejected_files(), "file_path", "status") == [
        ("cut.xlsx", "unreadable")
    ]


def test_ingests_drop_folder_files_exactly_once_across_restarts(
    spark, tmp_path, output_dir
):
    def ingest_files(files: dict) -> WorkbookIngest:
        source = DropFolderFeed(
            spark, write_files(tmp_path / "drop", files), output_dir
        )
        source.poll()
        job = WorkbookIngest(spark, output_dir)
        job.catch_up(source.stream())
        return job

    content = workbook(weekly_sheets(roster_line("1")))
    with stop_while_writing("shifts"):
        ingest_files({"_b.xlsx": content, "empty.xlsx": b""})
    ingest_files({})
    job = ingest_files({".c.xlsx": content})

    counts_by_file = job.result().groupBy("source_file").count()
    assert collect_sorted_tuples(counts_by_file) == [(".c.xlsx", 13), ("_b.xlsx", 13)]
    assert collect_sorted_tuples(job.rejected_files(), "file_path", "status") == [
        ("empty.xlsx", "unreadable")
    ]


@pytest.mark.parametrize("job_class", [CurrentCoverage, SheetRowIngest])
def test_files_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, output_dir, job_class
):
    grid = [*roster_header(), roster_line("1")]
    for n in range(7):
        append_part_file(tmp_path, "shifts", [{"row_id": n}, {"outlet_code": 10 + n}])
        rows = (
            {"source_file": str(n), "row_no": i, "cells": row}
            for i, row in enumerate(grid)
        )
        append_part_file(tmp_path, "sheet_rows", rows)
    job = job_class(spark, output_dir)
    folders_read = []
    original_read = BatchTable._read

    def store_spy(df, batch):
        folders_read.append(set())
        job_class.store(job, df, batch)

    def read_spy(table, folders):
        folders_read[-1].update(folders)
        return original_read(table, folders)

    table_name = "shifts" if job_class is CurrentCoverage else "sheet_rows"
    stream = stream_table(spark, str(tmp_path), table_name, batch_bytes=1)
    with (
        mock.patch.object(job, "store", store_spy),
        mock.patch.object(batches, "MAX_PIECES", 2),
        mock.patch.object(BatchTable, "_read", read_spy),
        mock.patch.object(
            batches.storage, "child_names", return_value=[]
        ) as mock_child_names,
    ):
        job.start(stream).awaitTermination()

    counts = list(map(len, folders_read))
    assert (
        counts[1:3] == counts[3:5] == counts[5:7] and mock_child_names.call_count <= 1
    )
    if job_class is CurrentCoverage:
        assert collect_sorted_tuples(job.result()) == [(MONDAY, "A", 8, 8, 0)]
    else:
        assert job.result().count() == 7 * 13


def test_correction_retracts_previous_group_and_stale_version_is_ignored(
    spark, output_dir, feed
):
    job = CurrentCoverage(spark, output_dir)
    assert collect_sorted_tuples(feed(job, "shifts", [{"row_id": 5}])) == [
        (MONDAY, "A", 1, 1, 0)
    ]
    expected = [(MONDAY, "B", 1, 0, 0)]
    correction = {"row_id": 9, "segment": "B", "planned_seller": "7"}
    assert collect_sorted_tuples(feed(job, "shifts", [correction])) == expected
    assert (
        collect_sorted_tuples(feed(job, "shifts", [{"row_id": 7, "segment": "C"}]))
        == expected
    )
    assert collect_sorted_tuples(job.current_shifts(), "row_id") == [(9,)]


def test_buffers_data_row_until_both_header_rows_arrive(spark, output_dir, feed):
    grid = [*roster_header(), roster_line("1")]
    captions, labels, data_row = (
        {"row_no": i, "cells": row} for i, row in enumerate(grid)
    )
    job = SheetRowIngest(spark, output_dir)

    assert feed(job, "sheet_rows", [data_row, labels, data_row]).count() == 0
    assert job.waiting_lines().count() == 1
    assert feed(job, "sheet_rows", [captions]).count() == 13
    assert job.waiting_lines().count() == 0
