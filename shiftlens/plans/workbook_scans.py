"""Scan and validate weekly workbooks without staging them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftlens.layout import DEFAULT_LAYOUT, LabelledSheet, WorkbookLayout
from shiftlens.sources import grids, workbooks
from shiftlens.sources.files import compute_file_digests, repartition_small_scan
from shiftlens.sources.tables import publish, read_table
from shiftlens.workspace import materialize, resolve_output_folder


def validate_workbooks(
    files: DataFrame, output_dir: str, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each file's validation status, and publish the `rejected_files` with their reasons."""
    pages = materialize(workbooks.decode(files, layout, sheets=()).drop("headers"))
    publish(workbooks.rejected_files(pages), output_dir, "rejected_files")
    return workbooks.get_file_statuses(pages).drop("reason")


def workbook_to_shifts(
    files: DataFrame, output_dir: str, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Unpivot wide rosters to one row per line and shift, and publish the `rejected_files`."""
    pages = materialize(workbooks.decode(files, layout, sheets=[layout.roster.name]))
    publish(workbooks.rejected_files(pages), output_dir, "rejected_files")
    return workbooks.shift_rows(pages, layout.roster)


def scan_workbook_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a folder's workbooks in parallel, and return each file's size and SHA-256 digest."""
    return compute_file_digests(workbooks.read_drop_folder(spark, input_dir))


def scan_workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Decode every sheet of a folder's workbooks into cells, and publish the `unreadable_files`."""
    pages = materialize(workbooks.decode(workbooks.read_drop_folder(spark, input_dir)))
    unreadable = workbooks.get_file_statuses(pages).filter(
        col("status") == workbooks.UNREADABLE
    )
    publish(unreadable.select("file_path", "reason"), output_dir, "unreadable_files")
    return workbooks.extract_sheet_cells(pages)


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `workbooks` table, one row per file, repartitioned for parallel decoding."""
    return repartition_small_scan(read_table(spark, data_dir, "workbooks"))


def run_validate_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every delivered file against the workbook layout and report rejection reasons."""
    folder = resolve_output_folder(spark, output_dir, "validate_workbooks")
    return validate_workbooks(load_workbooks(spark, data_dir), folder)


def run_workbook_to_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot each accepted workbook's roster to one row of strings per outlet line and shift."""
    folder = resolve_output_folder(spark, output_dir, "workbook_to_shifts")
    return workbook_to_shifts(load_workbooks(spark, data_dir), folder)


def run_scan_sheet_two_row_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every roster value with its two-row header, forward-filling merged header cells."""
    roster = DEFAULT_LAYOUT.roster
    return workbooks.extract_roster_cells(
        _load_sheet_pages(spark, data_dir, roster.name), roster
    )


def run_add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every roster line's outlet columns with their source file and row."""
    roster = DEFAULT_LAYOUT.roster
    lines = workbooks.roster_lines(
        _load_sheet_pages(spark, data_dir, roster.name), roster
    )
    return lines.select(
        *grids.lineage_columns(roster), *grids.select_outlet_cells(roster)
    )


def run_scan_sheet_header_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each accepted workbook's assignment sheet, skipping the title rows above the header."""
    return _load_labelled_rows(spark, data_dir, DEFAULT_LAYOUT.assignments)


def run_scan_sheet_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each accepted workbook's seller sheet, whose schema varies between files."""
    return _load_labelled_rows(spark, data_dir, DEFAULT_LAYOUT.sellers)


def _load_sheet_pages(spark: SparkSession, data_dir: str, sheet_name: str) -> DataFrame:
    return workbooks.decode(load_workbooks(spark, data_dir), sheets=[sheet_name])


def _load_labelled_rows(
    spark: SparkSession, data_dir: str, sheet: LabelledSheet
) -> DataFrame:
    return workbooks.extract_labelled_rows(
        _load_sheet_pages(spark, data_dir, sheet.name), sheet
    )
