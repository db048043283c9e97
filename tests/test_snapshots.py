"""Loads commit atomically across all tables in a data folder and support time travel."""

from __future__ import annotations

from pathlib import Path

import pytest

from shiftlens.cli import main
from shiftlens.plans.data_folder import GrowingDataFolder, load_drop_folder
from shiftlens.plans.lookups import run_filter_by_date
from shiftlens.sources.loads import LOADED_TABLES, pin_data_dir
from shiftlens.sources.tables import read_table
from shiftlens.streaming.coverage import DailyCoverage
from shiftlens.streaming.feeds import stream_table
from tests.support.compare import collect_sorted_tuples
from tests.support.failures import stop_before_publishing
from tests.support.rows import day, write_files, write_tables
from tests.support.workbook_files import roster_line, weekly_sheets, workbook


def write_drop_folder(folder: Path, *outlets: int) -> str:
    """Write one workbook per outlet, named by outlet code, plus one empty file."""
    sheets_by_file = {
        f"{n}.xlsx": weekly_sheets(roster_line(str(n), seller=None)) for n in outlets
    }
    files = {name: workbook(sheets) for name, sheets in sheets_by_file.items()}
    return write_files(folder, {**files, "empty.xlsx": b""})


def read_verified_outlets(spark, data_dir: str) -> list[int]:
    """Return outlet codes from a date lookup, asserting each table has exactly their files' rows."""
    monday_rows = run_filter_by_date(spark, data_dir, day(0)).collect()
    outlets = sorted({row.outlet_code for row in monday_rows})
    for name in LOADED_TABLES:
        counts = read_table(spark, data_dir, name).groupBy("source_file").count()
        assert collect_sorted_tuples(counts) == [
            (f"{n}.xlsx", 13 if name == "shifts" else 1) for n in outlets
        ]
    return outlets


def test_reports_read_only_committed_loads_and_support_time_travel(
    spark, tmp_path, capsys
):
    data_dir = str(tmp_path / "data")
    folder = GrowingDataFolder(spark, data_dir)
    assert folder.versions().isEmpty()
    load_drop_folder(spark, write_drop_folder(tmp_path / "a", 1), data_dir)
    v1_dir = pin_data_dir(spark, data_dir)
    v1_shifts_df = read_table(spark, data_dir, "shifts")

    with stop_before_publishing("loads"):
        folder.load_workbooks(write_drop_folder(tmp_path / "b", 1, 9))
    assert read_verified_outlets(spark, data_dir) == [1]
    folder.load_workbooks(write_drop_folder(tmp_path / "c", 1, 2))
    with stop_before_publishing("loads"):
        load_drop_folder(spark, write_drop_folder(tmp_path / "d", 8), data_dir)
    assert read_verified_outlets(spark, data_dir) == [1, 2]

    load_drop_folder(spark, write_drop_folder(tmp_path / "e", 3), data_dir)
    assert read_verified_outlets(spark, data_dir) == [3]
    assert collect_sorted_tuples(folder.log(), "file_path", "load_no") == [
        ("3.xlsx", 0),
        ("empty.xlsx", 0),
    ]
    assert collect_sorted_tuples(folder.versions()) == [
        (1, True, 1, 1),
        (3, False, 1, 0),
        (5, True, 1, 1),
    ]
    assert read_verified_outlets(spark, v1_dir) == [1] and v1_shifts_df.count() == 13
    main(["query", "coverage_by_segment", f"{data_dir}@v3"])
    main(["versions", data_dir])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|A|20|20|1.0|0|" in output and "|3|false|1|0|" in output
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{data_dir}@v2", "shifts")


def test_stream_processes_only_committed_loads_exactly_once(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    job = DailyCoverage(spark, str(tmp_path / "out"))
    folder = GrowingDataFolder(spark, data_dir)

    def count_unplanned() -> int:
        counts = job.catch_up(stream_table(spark, data_dir, "shifts"))
        return sum(row.unplanned for row in counts.collect())

    folder.load_workbooks(write_drop_folder(tmp_path / "drop", 1))
    drop_dir = write_drop_folder(tmp_path / "drop", 1, 2)
    with stop_before_publishing("loads"):
        folder.load_workbooks(drop_dir)
    assert count_unplanned() == 10
    folder.load_workbooks(drop_dir)
    assert count_unplanned() == 20


def test_unversioned_tables_are_read_directly_and_never_shadowed_by_loads(
    spark, tmp_path
):
    (tmp_path / "data@v1").mkdir()
    data_dir = write_tables(tmp_path / "data@v1", shifts=[{"outlet_code": 7}])
    with pytest.raises(FileExistsError, match="plain table"):
        load_drop_folder(spark, write_drop_folder(tmp_path / "drop", 1), data_dir)
    assert pin_data_dir(spark, data_dir) == data_dir
    assert collect_sorted_tuples(
        read_table(spark, data_dir, "shifts"), "outlet_code"
    ) == [(7,)]
