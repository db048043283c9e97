"""Tests for partition pruning and row group skipping in queries filtered by period or outlet."""

from __future__ import annotations

import inspect
import re
from datetime import date

import pytest

from shiftlens.catalog import discover_queries
from shiftlens.functions.dates import Period
from shiftlens.plans import coverage, data_folder, lookups
from shiftlens.sources import tables
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import ROSTER_SHEET, day, write_files
from tests.support.scans import run_scan
from tests.support.workbook_files import (
    roster_header,
    roster_line,
    weekly_sheets,
    workbook,
)


def make_weekly_workbook(week: int, outlets=(1, 2)) -> bytes:
    """Build a roster workbook for the given week, with an unparseable date on the last shift."""
    captions, labels = roster_header(first_day=7 * week)
    captions[captions.index(day(7 * week + 6))] = "soon"
    rows = [roster_line(str(outlet), seller=None) for outlet in outlets]
    return workbook({**weekly_sheets(), ROSTER_SHEET: [captions, labels, *rows]})


@pytest.fixture(scope="module", params=["built", "grown"])
def four_weeks(request, spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("weeks")
    drop_dir = write_files(
        root / "in", {f"{week}.xlsx": make_weekly_workbook(week) for week in range(4)}
    )
    if request.param == "built":
        data_folder.load_drop_folder(spark, drop_dir, str(root / "data"))
    else:
        data_folder.GrowingDataFolder(spark, str(root / "data")).load_workbooks(
            drop_dir
        )
    return str(root / "data")


def test_date_filter_scans_only_matching_week_partition(spark, four_weeks, capsys):
    filtered_df = lookups.run_filter_by_date(spark, four_weeks, day(9))
    filtered_df.explain("formatted")
    assert re.search(rf"PartitionFilters: .*week.*{day(7)}", capsys.readouterr().out)
    assert run_scan(filtered_df) == (4, 24, 1) and len(filtered_df.inputFiles()) == 1
    assert run_scan(lookups.run_filter_by_date(spark, four_weeks, day(70))) == (0, 0, 0)


def test_date_range_scans_only_overlapping_week_partitions(spark, four_weeks):
    date_range = f"{day(11)}..{day(14)}"
    assert run_scan(lookups.run_filter_by_date(spark, four_weeks, date_range)) == (
        12,
        48,
        2,
    )
    assert run_scan(lookups.run_filter_unplanned(spark, four_weeks, date_range))[
        ::2
    ] == (8, 2)
    assert run_scan(lookups.run_filter_by_outlet(spark, four_weeks, 2, date_range))[
        ::2
    ] == (6, 2)
    report = coverage.run_coverage_of_period(spark, four_weeks, date_range)
    assert collect_sorted_tuples(report) == [("A", 8, 8, 1.0, 0)]


def test_all_reports_with_days_parameter_prune_partitions(
    spark, four_weeks, monkeypatch
):
    # Materializing an intermediate result would hide its source files from inputFiles().
    monkeypatch.setattr(coverage, "materialize", lambda df: df)
    queries = discover_queries().values()
    reports = [
        query for query in queries if "days" in inspect.signature(query).parameters
    ]
    assert len(reports) > 10
    for report in reports:
        (file,) = report(spark, four_weeks, days=f"{day(8)}..{day(13)}").inputFiles()
        assert f"week={day(7)}" in file


def test_outlet_filter_skips_most_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CLUSTERED_ROW_GROUP_BYTES", 4096)
    unsorted_workbook = make_weekly_workbook(0, (n * 37 % 200 for n in range(200)))
    drop_dir = write_files(tmp_path / "in", {"a.xlsx": unsorted_workbook})
    data_folder.load_drop_folder(spark, drop_dir, str(tmp_path))
    scan = run_scan(lookups.run_filter_by_outlet(spark, str(tmp_path), 120))
    assert scan.returned_rows == 13 and scan.read_rows < 13 * 200 / 8

    (file,) = tmp_path.glob(f"loads/shifts/*/week={day(0)}/*.parquet")
    outlet_codes = [row.outlet_code for row in spark.read.parquet(str(file)).collect()]
    assert outlet_codes == sorted(outlet_codes)


def test_period_parses_single_date_and_rejects_invalid_ranges():
    assert Period.parse("2022-03-01") == Period(date(2022, 3, 1), date(2022, 3, 1))
    for text in ("2022-03-02..2022-03-01", "2022-03-01..", "March"):
        with pytest.raises(ValueError):
            Period.parse(text)
