"""Ingest weekly workbooks into three staged CSV tables and build the coverage report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, isnull, length, lit

from shiftlens.functions.text import blank_to_null
from shiftlens.layout import DEFAULT_LAYOUT, WorkbookLayout
from shiftlens.operators.reshape import cast_to_text, map_columns, text_columns
from shiftlens.plans.coverage import coverage_by_segment
from shiftlens.plans.enrich import enrich_shifts
from shiftlens.plans.export import EXPORT_NAME
from shiftlens.schemas import LINEAGE_COLUMNS, Columns, to_ddl
from shiftlens.sources import workbooks
from shiftlens.sources.csv_tables import read_csv, write_csv
from shiftlens.sources.releases import Releases
from shiftlens.sources.tables import publish, read_table
from shiftlens.workspace import cached, materialize_as_table, resolve_output_folder


def staged_columns(layout: WorkbookLayout = DEFAULT_LAYOUT) -> dict[str, Columns]:
    """Return the staging schemas. Non-lineage columns are strings, so codes keep leading zeros."""
    roster = layout.roster
    shift_columns = (*roster.labels, "shift", "shift_date", *roster.block_offsets)
    return {
        "shifts": {
            **LINEAGE_COLUMNS,
            "slot": "int",
            **dict.fromkeys(shift_columns, "string"),
        },
        "assignments": {
            **LINEAGE_COLUMNS,
            **dict.fromkeys(layout.assignments.labels, "string"),
        },
        "sellers": {
            **LINEAGE_COLUMNS,
            **dict.fromkeys(layout.sellers.labels, "string"),
        },
    }


def decode_for_staging(
    files: DataFrame, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Decode the roster, assignment and seller sheets, opening each workbook once."""
    sheets = [layout.roster.name, layout.assignments.name, layout.sellers.name]
    return workbooks.decode(files, layout, sheets)


def sheet_tables(pages: DataFrame, layout: WorkbookLayout) -> dict[str, DataFrame]:
    """Return the rows of the accepted workbooks, keyed by table name."""
    return {
        "shifts": workbooks.shift_rows(pages, layout.roster),
        "assignments": workbooks.extract_labelled_rows(pages, layout.assignments),
        "sellers": workbooks.extract_labelled_rows(pages, layout.sellers),
    }


def tables_to_stage(pages: DataFrame, layout: WorkbookLayout) -> dict[str, DataFrame]:
    """Prepare `sheet_tables` for staging, converting blank strings to null in `shifts` only."""
    tables = sheet_tables(pages, layout)
    shifts = tables["shifts"]
    return {
        **tables,
        "shifts": map_columns(shifts, _value_columns(shifts), blank_to_null),
    }


def write_staging(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Replace the staged CSV tables. `read_staging` switches atomically once all are written."""
    with _staging_releases(spark, output_dir).publish() as release:
        for name, table in tables.items():
            release.notes[name] = write_csv(table, output_dir, name)


def staging_is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the most recent `write_staging` to `output_dir` completed."""
    return _staging_releases(spark, output_dir).is_up_to_date()


def read_staging(
    spark: SparkSession, output_dir: str, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> dict[str, DataFrame]:
    """Read the latest complete staging release with explicit schemas. Raises if there is none."""
    releases = _staging_releases(spark, output_dir).get().notes
    return {
        name: read_csv(spark, output_dir, name, to_ddl(columns), releases[name])
        for name, columns in staged_columns(layout).items()
    }


def stage_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> None:
    """Stage the workbooks in `input_dir`, along with `accepted_files` and `rejected_files`."""
    files = workbooks.read_drop_folder(spark, input_dir)
    with cached(decode_for_staging(files, layout)) as pages:
        file_metadata = materialize_as_table(
            pages.filter(isnull("sheet")).drop("headers", "rows")
        )
        accepted = workbooks.get_file_statuses(file_metadata).filter(
            col("status") == workbooks.OK
        )
        audit_tables = {
            "accepted_files": accepted.select(col("file_path").alias("source_file")),
            "rejected_files": workbooks.rejected_files(file_metadata),
        }
        write_staging(
            spark, {**tables_to_stage(pages, layout), **audit_tables}, output_dir
        )


def staging_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null value count and total text length per file and table."""

    def summarize(name: str, table: DataFrame) -> DataFrame:
        value_columns = _value_columns(table)
        return table.groupBy("source_file", lit(name).alias("table_name")).agg(
            count("*").alias("row_count"),
            sum(count(column) for column in value_columns).alias("filled_cells"),
            F.sum(length(concat_ws("", *value_columns))).alias("text_length"),
        )

    return reduce(
        DataFrame.union, (summarize(name, table) for name, table in tables.items())
    )


def ingest_directory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Stage a folder's workbooks as CSV, replacing previous output, and summarize the result.

    Returns the `staging_summary` of the tables as read back, with zeros for an empty sheet.
    """
    stage_workbooks(spark, input_dir, output_dir, layout)
    tables = read_staging(spark, output_dir, layout)
    accepted = read_csv(spark, output_dir, "accepted_files", "source_file string")
    expected = accepted.withColumn("table_name", explode(lit(list(tables))))
    return expected.join(staging_summary(tables), expected.columns, "left").fillna(0)


def workbooks_to_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
    *,
    resume: bool = False,
) -> DataFrame:
    """Stage a folder's workbooks, export the enriched shifts, and publish the coverage report.

    With `resume`, complete staging output in `output_dir` is reused and no workbooks are read.
    Partially written staging output is always rebuilt.
    """
    if not (resume and staging_is_complete(spark, output_dir)):
        stage_workbooks(spark, input_dir, output_dir, layout)
    staged = read_staging(spark, output_dir, layout)
    enriched = enrich_shifts(
        staged["shifts"], staged["assignments"], row_key=tuple(LINEAGE_COLUMNS)
    )
    write_csv(enriched, output_dir, EXPORT_NAME)
    return publish(coverage_by_segment(enriched), output_dir, "coverage_by_segment")


def run_sink_staging_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three stored tables as staged CSV, then read them back and summarize them."""
    folder = resolve_output_folder(spark, output_dir, "sink_staging_csv")
    tables = {}
    for name, columns in staged_columns().items():
        string_cols = [column for column, dtype in columns.items() if dtype == "string"]
        tables[name] = cast_to_text(
            read_table(spark, data_dir, name).select(*columns), string_cols
        )
    write_staging(spark, tables, folder)
    return staging_summary(read_staging(spark, folder))


def _staging_releases(spark: SparkSession, output_dir: str) -> Releases:
    """Return the staging releases, each of which is only a manifest of per-table releases."""
    return Releases(spark, output_dir, "staging", "staging")


def _value_columns(table: DataFrame) -> list[str]:
    return text_columns(table.drop("source_file"))
