"""Workbook queries match the pure-Python reference readers."""

from __future__ import annotations

from dataclasses import replace

from shiftlens.layout import DEFAULT_LAYOUT, OUTLET_LABELS, RosterSheet
from shiftlens.plans import workbook_scans
from shiftlens.sources import workbooks
from shiftlens.sources.tables import read_published
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plain_readers import read_reference_shifts, plain_workbooks
from tests.support.rows import ROSTER_SHEET, table, write_files
from tests.support.workbook_files import (
    ASSIGNMENT_SHEET,
    roster_line,
    weekly_sheets,
    workbook,
    workbook_from_xml,
)


def make_workbooks_df(spark, files: dict[str, bytes]):
    rows = [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
    return table(spark, "workbooks", rows)


def test_validation_reports_status_for_every_file(spark, data_dir, tmp_path):
    books = plain_workbooks(data_dir)
    expected = [
        {
            "file_path": b.path,
            "status": b.status,
            "roster_width": b.width,
            "size_bytes": b.size,
        }
        for b in books
    ]
    statuses = workbook_scans.run_validate_workbooks(spark, data_dir, str(tmp_path))
    assert_same_rows(statuses, expected)
    rejected = read_published(spark, str(tmp_path), "rejected_files")
    assert collect_sorted_tuples(rejected, "file_path", "status") == sorted(
        (book.path, book.status)
        for book in books
        if book.status not in ("ok", "ignored")
    )


def test_workbook_to_shifts_matches_reference(spark, data_dir):
    assert_same_rows(
        workbook_scans.run_workbook_to_shifts(spark, data_dir),
        read_reference_shifts(data_dir),
    )


def test_assignment_sheet_scan_matches_reference(spark, data_dir):
    expected = [row for book in plain_workbooks(data_dir) for row in book.assignments()]
    assert_same_rows(
        workbook_scans.run_scan_sheet_header_offset(spark, data_dir), expected
    )


def test_seller_sheet_scan_matches_reference(spark, data_dir):
    expected = [row for book in plain_workbooks(data_dir) for row in book.sellers()]
    assert_same_rows(workbook_scans.run_scan_sheet_plain(spark, data_dir), expected)


def test_maps_roster_cells_to_both_header_rows(spark, data_dir):
    expected = [
        {
            **lineage,
            "column_no": column,
            "caption": book.caption(column),
            "label": book.sheets[ROSTER_SHEET][1].get(column),
            "cell_text": text,
        }
        for book in plain_workbooks(data_dir)
        for lineage, cells in book.lines()
        for column, text in cells.items()
    ]
    assert_same_rows(
        workbook_scans.run_scan_sheet_two_row_header(spark, data_dir), expected
    )


def test_adds_file_and_row_lineage_to_roster_lines(spark, data_dir):
    expected = [
        {**lineage, **{name: cells.get(i) for i, name in enumerate(OUTLET_LABELS)}}
        for book in plain_workbooks(data_dir)
        for lineage, cells in book.lines()
    ]
    assert_same_rows(workbook_scans.run_add_lineage(spark, data_dir), expected)


def test_reports_rejected_files_with_reason(spark, tmp_path):
    sheets = weekly_sheets(roster_line("1"))
    files = {
        "good.xlsx": workbook(sheets),
        "narrow.xlsx": workbook(weekly_sheets(blocks=12)),
        "one.xlsx": workbook({ROSTER_SHEET: sheets[ROSTER_SHEET]}),
        "unlabelled.xlsx": workbook({**sheets, ASSIGNMENT_SHEET: []}),
        "zero.xlsx": b"",
    }
    shifts = workbook_scans.workbook_to_shifts(
        make_workbooks_df(spark, files), str(tmp_path)
    )

    assert collect_sorted_tuples(shifts.groupBy("source_file").count()) == [
        ("good.xlsx", 13)
    ]
    assert collect_sorted_tuples(
        read_published(spark, str(tmp_path), "rejected_files")
    ) == [
        ("narrow.xlsx", "too_narrow", "the roster has 108 of 116 columns"),
        ("one.xlsx", "missing_sheet", "no sheet Inf Asig Vend-Pv, GESCOM"),
        ("unlabelled.xlsx", "bad_header", "no label Código punto de venta"),
        ("zero.xlsx", "unreadable", "BadZipFile: File is not a zip file"),
    ]


def test_fourteen_block_layout_reads_sunday_afternoon(spark, tmp_path):
    layout = replace(DEFAULT_LAYOUT, roster=RosterSheet(blocks=14))
    files = {
        f"{blocks}.xlsx": workbook(
            weekly_sheets(roster_line("1", blocks=blocks), blocks=blocks)
        )
        for blocks in (13, 14)
    }
    shifts = workbook_scans.workbook_to_shifts(
        make_workbooks_df(spark, files), str(tmp_path), layout
    )

    rows = collect_sorted_tuples(shifts, "source_file", "slot", "shift", "shift_date")
    assert len(rows) == 14
    assert rows[-1] == ("14.xlsx", 13, "TARDE", "2022-01-09")


def test_propagates_roster_header_to_every_page(spark):
    row_count = 2 * workbooks.PAGE_ROWS + 1
    content = workbook(weekly_sheets(*([str(outlet)] for outlet in range(row_count))))
    pages = workbooks.decode(make_workbooks_df(spark, {"long.xlsx": content}))
    shifts = workbooks.shift_rows(pages, DEFAULT_LAYOUT.roster)

    sunday_shifts = collect_sorted_tuples(
        shifts.filter("slot = 12"), "source_row", "outlet_code", "shift_date"
    )
    assert sunday_shifts == [(row, str(row), "2022-01-09") for row in range(row_count)]


def test_file_with_corrupt_last_sheet_yields_no_cells(spark, tmp_path):
    row_xml = '<row><c t="str"><v>x</v></c></row>'
    # The second sheet's XML is intentionally malformed.
    files = {
        "damaged.xlsx": workbook_from_xml(
            {"first": row_xml, "second": row_xml + "<row>"}
        ),
        "sound.xlsx": workbook_from_xml({"first": row_xml}),
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    cells = workbook_scans.scan_workbook_cells(spark, input_dir, str(output_dir))

    assert collect_sorted_tuples(cells) == [("sound.xlsx", "first", 0, 0, "x")]
    unreadable = read_published(spark, str(output_dir), "unreadable_files")
    assert collect_sorted_tuples(unreadable, "file_path") == [("damaged.xlsx",)]
