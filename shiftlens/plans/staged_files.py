"""Jobs that resume from previously staged CSV files when the source workbooks are unavailable."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shiftlens.plans.coverage import coverage_by_segment
from shiftlens.plans.enrich import enrich_shifts, prepare_shifts
from shiftlens.sources import staged_csv
from shiftlens.sources.csv_records import parse_csv_texts
from shiftlens.sources.files import repartition_small_scan
from shiftlens.sources.staged_csv import ASSIGNMENTS, SELLERS, SHIFTS, CsvSpec
from shiftlens.sources.tables import publish, read_table
from shiftlens.workspace import materialize

_COVERAGE_COLUMNS = (
    "outlet_code",
    "operating_days",
    "shift_date",
    "planned_seller",
    "segment",
)


class RosterTables(NamedTuple):
    """The three input tables for all reports."""

    shifts: DataFrame
    assignments: DataFrame
    sellers: DataFrame


def scan_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    kind: CsvSpec = SHIFTS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read staged CSV files of the given `kind` and publish `malformed_records`.

    If `columns` is set, other fields are pruned before reaching Spark, except in malformed records.
    """
    spec = kind if columns is None else kind.only(columns)
    (df,) = _read_kinds(spark, input_dir, output_dir, [spec])
    return df


def staged_csv_to_coverage(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build the coverage report from staged shift files, reading only the five required columns."""
    shifts = scan_csv(spark, input_dir, output_dir, columns=_COVERAGE_COLUMNS)
    return coverage_by_segment(prepare_shifts(shifts))


def enrich_staged_csv(
    spark: SparkSession, input_dir: str, output_dir: str
) -> RosterTables:
    """Load all three staged tables, enrich the shifts, and publish `malformed_records`."""
    kinds = [SHIFTS, ASSIGNMENTS, SELLERS]
    shifts, assignments, sellers = _read_kinds(spark, input_dir, output_dir, kinds)
    enriched = enrich_shifts(shifts, assignments, row_key=("file_path", "row_index"))
    return RosterTables(enriched, assignments, sellers)


def run_infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each staged file's column types to reveal schema drift and codes with leading zeros."""
    files = repartition_small_scan(read_table(spark, data_dir, "staged_csv"))
    return staged_csv.infer_types(parse_csv_texts(files))


def _read_kinds(
    spark: SparkSession, input_dir: str, output_dir: str, kinds: list[CsvSpec]
) -> list[DataFrame]:
    pages = materialize(staged_csv.read_pages(spark, input_dir, kinds))
    publish(staged_csv.malformed_records(pages), output_dir, "malformed_records")
    return [staged_csv.parse_typed_records(pages, kind).drop("place") for kind in kinds]
