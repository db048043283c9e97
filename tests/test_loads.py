"""Incrementally loaded tables match the result of a single full load."""

from __future__ import annotations

import csv
import io
from pathlib import Path
from unittest import mock

from shiftlens.plans import ingest, sync
from shiftlens.plans.coverage import run_coverage_by_segment
from shiftlens.plans.daily_reports import staged_csv_to_reports
from shiftlens.plans.data_folder import GrowingDataFolder
from shiftlens.sources.staged_csv import SHIFT_LABELS
from shiftlens.sources.tables import get_published_folder
from shiftlens.streaming.coverage import run_stream_daily_coverage
from tests.support.compare import collect_sorted_tuples
from tests.support.failures import stop_before_publishing, stop_while_writing
from tests.support.rows import write_files
from tests.support.workbook_files import roster_line, weekly_sheets, workbook


def roster(num_outlets: int) -> bytes:
    return workbook(
        weekly_sheets(*(roster_line(str(n), seller=None) for n in range(num_outlets)))
    )


def history(folder: Path) -> str:
    """Write history CSVs: two unplanned Monday shifts sharing an index, and a truncated record."""
    columns = ("source_file", "outlet_code", "operating_days", "shift_date", "segment")
    record = ["0", "old.xlsx", "5.0", "L", "2021-12-20", "A"]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["", *map(SHIFT_LABELS.get, columns)], record, record, ["1"]]
    )
    return write_files(
        folder, {"A1/shifts.csv": buffer.getvalue(), "A1/sellers.csv": ",Nombre\n0,B"}
    )


def test_incremental_loads_match_full_load(spark, tmp_path):
    csv_dir = history(tmp_path / "csv")
    data_dir = str(tmp_path / "data")
    first_batch = {"a.xlsx": roster(1), "old.xlsx": roster(7), "empty.xlsx": b""}
    folder = GrowingDataFolder(spark, data_dir)
    folder.load_history(csv_dir)
    folder.load_workbooks(write_files(tmp_path / "drop", first_batch))
    initial_ids = collect_sorted_tuples(
        folder.table("shifts"), "row_id", "file_path", "slot"
    )

    # If the already logged files were reprocessed, their statuses would swap.
    second_batch = {"a.xlsx": b"", "empty.xlsx": roster(1), "b.xlsx": roster(2)}
    drop_dir = write_files(tmp_path / "drop", second_batch)
    with stop_before_publishing("loads"):
        folder.load_workbooks(drop_dir)
    folder.load_workbooks(drop_dir)
    written_paths = sorted(Path(data_dir).rglob("*"))
    folder.load_history(csv_dir)
    folder.load_workbooks(drop_dir)

    assert sorted(Path(data_dir).rglob("*")) == written_paths
    assert {"week=2021-12-20", "week=2022-01-03"} <= {
        path.name for path in written_paths
    }
    assert collect_sorted_tuples(folder.log().drop("reason")) == [
        ("A1/sellers.csv", 0, "ok"),
        ("A1/shifts.csv", 0, "ok"),
        ("a.xlsx", 1, "ok"),
        ("b.xlsx", 2, "ok"),
        ("empty.xlsx", 1, "unreadable"),
        ("old.xlsx", 0, "in_history"),
    ]
    assert collect_sorted_tuples(folder.malformed_records()) == [
        ("A1/shifts.csv", 6, ["1"])
    ]
    ids = collect_sorted_tuples(folder.table("shifts"), "row_id", "file_path", "slot")
    assert ids[:15] == initial_ids and len({row[0] for row in ids}) == len(ids) == 41

    full_load = GrowingDataFolder(spark, str(tmp_path / "full"))
    full_load.load_history(csv_dir)
    full_load.load_workbooks(
        write_files(tmp_path / "all", {**second_batch, **first_batch})
    )
    for loaded_dir in (data_dir, str(tmp_path / "full")):
        assert collect_sorted_tuples(run_coverage_by_segment(spark, loaded_dir)) == [
            ("A", 32, 32, 1.0, 0)
        ]
    assert (
        sum(
            row.unplanned
            for row in run_stream_daily_coverage(spark, data_dir).collect()
        )
        == 32
    )


def test_sync_matches_full_ingest_and_decodes_only_changed_files(spark, tmp_path):
    removed, unchanged, modified, corrupted = (
        f"{name}_2022_01_03.xlsx" for name in "abcd"
    )
    other_week, added = "e_2022_01_10.xlsx", "f.xlsx"
    initial_files = dict.fromkeys(
        (removed, unchanged, modified, corrupted, other_week), roster(1)
    )
    drop_dir = write_files(tmp_path / "drop", initial_files)
    job = sync.FolderSync(spark, str(tmp_path / "out"))
    job.run(drop_dir)

    (tmp_path / "drop" / removed).unlink()
    updated_files = {
        unchanged: initial_files[unchanged],
        modified: roster(2),
        corrupted: b"",
        added: roster(3),
    }
    write_files(tmp_path / "drop", updated_files)
    with stop_while_writing("manifest"):
        job.run(drop_dir)
    assert job.tables()["shifts"].count() == 5 * 13
    with mock.patch.object(
        sync, "decode_for_staging", wraps=sync.decode_for_staging
    ) as decode_spy:
        changes = job.run(drop_dir)
    assert collect_sorted_tuples(decode_spy.call_args.args[0], "file_path") == [
        (modified,),
        (corrupted,),
        (added,),
    ]
    assert collect_sorted_tuples(
        job.measure(changes), "file_path", "change", "status", "shift_rows"
    ) == [
        (removed, "removed", None, 0),
        (unchanged, "unchanged", "ok", 13),
        (modified, "replaced", "ok", 26),
        (corrupted, "replaced", "unreadable", 0),
        (other_week, "unchanged", "ok", 13),
        (added, "added", "ok", 39),
    ]
    assert collect_sorted_tuples(job.rejected_files(), "file_path") == [(corrupted,)]
    ingest.stage_workbooks(spark, drop_dir, str(tmp_path / "fresh"))
    synced_tables = job.tables()
    for name, expected_df in ingest.read_staging(
        spark, str(tmp_path / "fresh")
    ).items():
        assert collect_sorted_tuples(synced_tables[name]) == collect_sorted_tuples(
            expected_df
        )

    written_paths = sorted((tmp_path / "out").rglob("*"))
    assert {row.change for row in job.run(drop_dir).collect()} == {"unchanged"}
    assert sorted((tmp_path / "out").rglob("*")) == written_paths


def test_daily_run_publishes_reports_from_staged_csv(spark, tmp_path):
    metrics_df = staged_csv_to_reports(
        spark, history(tmp_path / "csv"), str(tmp_path / "out")
    )
    assert {
        ("coverage_by_segment", "A", None, "unplanned_ratio", 1),
        ("anti_join_unassigned_outlets", None, 5, "shift_rows", 2),
        ("seller_versions", None, None, "rows_after", 1),
    } <= set(
        collect_sorted_tuples(
            metrics_df, "report", "segment", "outlet_code", "measure", "value"
        )
    )
    expected_tables = {"malformed_records", "enriched_shifts"}
    assert expected_tables <= {path.name for path in (tmp_path / "out").iterdir()}
    release_dir = Path(get_published_folder(spark, str(tmp_path / "out"), "reports"))
    expected_reports = {
        "coverage_by_segment",
        "quality_report",
        "absences_at_unassigned",
    }
    assert expected_reports <= {path.name for path in release_dir.iterdir()}
