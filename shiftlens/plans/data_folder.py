"""Build the data folder that reports read, by full load from workbooks or by incremental loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from shiftlens.functions.dates import parse_date
from shiftlens.functions.staffing import is_assigned, is_required, is_unplanned
from shiftlens.functions.text import NUMBER_PARSERS
from shiftlens.layout import DEFAULT_LAYOUT, WorkbookLayout
from shiftlens.operators.joins import lookup
from shiftlens.operators.ordering import running_totals
from shiftlens.operators.reshape import rewrite_columns, text_columns, union_by_name
from shiftlens.plans.audits import check_staged_files
from shiftlens.plans.enrich import enrich_shifts
from shiftlens.plans.ingest import decode_for_staging, sheet_tables
from shiftlens.plans.workbook_scans import load_workbooks
from shiftlens.schemas import TABLE_SCHEMAS, to_ddl
from shiftlens.sources import staged_csv, storage, workbooks
from shiftlens.sources.batches import week_partition_name
from shiftlens.sources.csv_records import parse_csv_files
from shiftlens.sources.files import read_files
from shiftlens.sources.loads import (
    LOADED_TABLES,
    Snapshot,
    next_load,
    get_snapshot,
    list_snapshots,
)
from shiftlens.sources.tables import build_parquet_writer, publish, table_path
from shiftlens.workspace import (
    cached,
    materialize,
    materialize_as_table,
    resolve_output_folder,
)

# Status of a workbook that is skipped because staged shifts already reference it as their source.
IN_HISTORY = "in_history"

# Shifts are partitioned by week and sorted by outlet within each file.
_LAYOUTS = {"shifts": ("week", ("outlet_code", "row_id"))}
_LINEAGE_COLUMNS = {"file_path": "string", "load_no": "int"}
_LOG, _MALFORMED = "log", "malformed_records"
_LOG_COLUMNS = {**_LINEAGE_COLUMNS, "status": "string", "reason": "string"}
_MALFORMED_COLUMNS = {
    "file_path": "string",
    "expected_fields": "int",
    "cells": "array<string>",
}

# Each load assigns row IDs from its own non-overlapping range.
_IDS_PER_LOAD = 2**48


def build_data_folder(
    files: DataFrame,
    arrivals: DataFrame,
    data_dir: str,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Rebuild the `shifts`, `assignments` and `sellers` tables in `data_dir` from `files`.

    `arrivals` maps each `file_path` to its `received_at`. Numeric columns are parsed, but text is
    not yet cleaned. Shifts are partitioned by week and sorted by outlet. Reports see the previous
    tables until all three are complete. Publishes `rejected_files` and returns the shape check
    results for the new tables.
    """
    with cached(decode_for_staging(files, layout)) as pages:
        tables = _workbook_rows(pages, layout)
        log_entries = workbooks.get_file_statuses(pages)
        snapshot = _add_load(
            Snapshot(files.sparkSession, data_dir), tables, arrivals, log_entries
        )
        publish(workbooks.rejected_files(pages), data_dir, "rejected_files")
    stored_tables = {
        name: snapshot.read(name, TABLE_SCHEMAS[name]) for name in LOADED_TABLES
    }
    return check_staged_files(**stored_tables, blocks=layout.roster.blocks)


def load_drop_folder(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build a data folder from `input_dir`, using workbook modification times as `received_at`."""
    listing = workbooks.list_workbooks(spark, input_dir)
    return build_data_folder(read_files(listing, input_dir), listing, data_dir, layout)


class GrowingDataFolder:
    """A data folder backfilled from staged CSV history and extended with weekly workbooks.

    Loads are append-only: they read only files missing from the log and never rewrite existing
    rows or IDs. Rows and log entries are committed atomically, so an interrupted load is invisible
    to reports and safe to retry. The folder can also be initialized with `build_data_folder`.
    Loads must not run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        layout: WorkbookLayout = DEFAULT_LAYOUT,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._layout = layout

    def load_history(self, csv_dir: str, load_no: int | None = None) -> None:
        """Load new staged CSV files under `csv_dir` and mark their source workbooks as loaded.

        These files have no sheet row or block, so the record number and 0 are used instead.
        """
        listing = staged_csv.list_staged_files(
            self._spark, csv_dir, staged_csv.CSV_SPECS.values()
        )
        new_files = materialize_as_table(self._not_logged(listing))
        if new_files.isEmpty():
            return
        lineage = {
            "source_file": F.col("file_path"),
            "source_row": coalesce("row_index", "place"),
            "slot": lit(0),
        }
        with cached(parse_csv_files(new_files, csv_dir)) as pages:
            records = {
                name: staged_csv.parse_typed_records(pages, spec)
                for name, spec in staged_csv.CSV_SPECS.items()
            }
            tables = {name: df.withColumns(lineage) for name, df in records.items()}
            source_override = {"source_file": coalesce("source_file", "file_path")}
            tables["shifts"] = records["shifts"].withColumns(lineage | source_override)
            sources = (
                records["shifts"]
                .select(F.col("source_file").alias("file_path"))
                .dropna()
            )
            log_entries = new_files.select(
                "file_path", lit(workbooks.OK).alias("status")
            ).union(
                self._not_logged(sources.distinct()).withColumn(
                    "status", lit(IN_HISTORY)
                )
            )
            log_entries = log_entries.withColumn("reason", lit(None).cast("string"))
            malformed = staged_csv.malformed_records(pages)
            _add_load(self._now(), tables, new_files, log_entries, malformed, load_no)

    def load_workbooks(self, input_dir: str, load_no: int | None = None) -> None:
        """Load the new workbooks in `input_dir`.

        They are logged under `load_no`, which defaults to a zero-based index of non-empty loads.
        """
        listing = workbooks.list_workbooks(self._spark, input_dir)
        new_files = materialize_as_table(self._not_logged(listing))
        if new_files.isEmpty():
            return
        with cached(
            decode_for_staging(read_files(new_files, input_dir), self._layout)
        ) as pages:
            tables = _workbook_rows(pages, self._layout)
            log_entries = workbooks.get_file_statuses(pages)
            _add_load(self._now(), tables, new_files, log_entries, load_no=load_no)

    def table(self, name: str) -> DataFrame:
        """Read a table across all committed loads, including `file_path` and `load_no`."""
        return self._now().read(name, _stored_columns(name))

    def log(self) -> DataFrame:
        """Return every file loaded, rejected or referenced by the history, with its `load_no`."""
        return self._now().read(_LOG, _LOG_COLUMNS)

    def malformed_records(self) -> DataFrame:
        """Return the quarantined CSV records with their file paths."""
        return self._now().read(_MALFORMED, _MALFORMED_COLUMNS)

    def versions(self) -> DataFrame:
        """List each committed load's `version`, full-load flag and file counts by outcome.

        To query the folder as of a version, use `<data_dir>@v<version>` as the data folder.
        """
        snapshots = list_snapshots(self._spark, self._data_dir)
        is_full = {
            snapshot.loads[-1]: len(snapshot.loads) == 1 for snapshot in snapshots
        }
        all_loads = Snapshot(self._spark, self._data_dir, tuple(is_full))
        log = all_loads.read(_LOG, {"status": "string", "load": "int"}).toDF(
            "status", "version"
        )
        non_error_statuses = (workbooks.OK, workbooks.IGNORED, IN_HISTORY)
        counts = log.groupBy("version").agg(
            count_if(F.col("status") == workbooks.OK).alias("loaded_files"),
            count_if(~F.col("status").isin(*non_error_statuses)).alias(
                "rejected_files"
            ),
        )
        versions = self._spark.createDataFrame(
            [*is_full.items()], "version int, is_full boolean"
        )
        return versions.join(counts, "version", "left").fillna(0).orderBy("version")

    def contents(self) -> DataFrame:
        """Count each table's rows per file, breaking shifts down by week, segment and flag."""

        def group_by_file(name: str, df: DataFrame, *keys):
            return df.groupBy(
                lit(name).alias("table_name"), "file_path", *keys, "load_no"
            )

        row_count = count("*").alias("row_count")
        week = F.col("week").try_cast("date").alias("week_start")
        enriched = enrich_shifts(self.table("shifts"), self.table("assignments"))
        shift_counts = group_by_file("shifts", enriched, week, "segment").agg(
            row_count,
            count_if(is_required()).alias("required_shifts"),
            count_if(is_required() & is_unplanned()).alias("unplanned"),
            count_if(is_assigned()).alias("assigned_shifts"),
        )
        grouped = (
            group_by_file(name, self.table(name)) for name in ("assignments", "sellers")
        )
        return union_by_name(
            [shift_counts, *(table.agg(row_count) for table in grouped)]
        )

    def _now(self) -> Snapshot:
        return get_snapshot(self._spark, self._data_dir)

    def _not_logged(self, files: DataFrame) -> DataFrame:
        return files.join(self.log(), "file_path", "left_anti")


def run_build_data_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the three report input tables from the stored workbooks and check their shape."""
    files = load_workbooks(spark, data_dir)
    return build_data_folder(
        files, files, resolve_output_folder(spark, output_dir, "build_data_folder")
    )


def _add_load(
    base: Snapshot,
    tables: Mapping[str, DataFrame],
    arrivals: DataFrame,
    log_entries: DataFrame,
    malformed: DataFrame | None = None,
    load_no: int | None = None,
) -> Snapshot:
    """Commit a load and its `log_entries` on top of `base`, and return the new snapshot."""
    for path in (table_path(base.data_dir, name) for name in tables):
        if storage.exists(base.spark, path):
            raise FileExistsError(f"A load would hide the plain table {path}")
    if malformed is None:
        malformed = base.spark.createDataFrame([], to_ddl(_MALFORMED_COLUMNS)).limit(0)
    load_no_col = lit(len(base.loads) if load_no is None else load_no)
    with next_load(base) as snapshot:
        for name, df in tables.items():
            prepared = _prepare_for_storage(
                name, df, arrivals, len(base.loads) * _IDS_PER_LOAD
            )
            output = prepared.withColumn("load_no", load_no_col).select(
                *_stored_columns(name)
            )
            build_parquet_writer(output, *_LAYOUTS.get(name, ())).save(
                snapshot.folders(name)[-1]
            )
        malformed.select(*_MALFORMED_COLUMNS).write.parquet(
            snapshot.folders(_MALFORMED)[-1]
        )
        log = log_entries.withColumn("load_no", load_no_col).select(*_LOG_COLUMNS)
        log.write.parquet(snapshot.folders(_LOG)[-1])
    return snapshot


def _stored_columns(name: str) -> dict[str, str]:
    partition_columns = {"week": "string"} if name in _LAYOUTS else {}
    return {**TABLE_SCHEMAS[name], **partition_columns, **_LINEAGE_COLUMNS}


def _workbook_rows(pages: DataFrame, layout: WorkbookLayout) -> dict[str, DataFrame]:
    """Return accepted workbooks' rows with parsed numbers, `file_path` and position (`place`)."""
    tables = {}
    for name, df in sheet_tables(pages, layout).items():
        row_no, schema = F.col("source_row"), TABLE_SCHEMAS[name]
        position = (
            row_no * layout.roster.blocks + F.col("slot")
            if name == "shifts"
            else row_no
        )
        numeric_columns = (
            col for col in text_columns(df) if schema[col] in NUMBER_PARSERS
        )
        typed = rewrite_columns(
            df, {col: NUMBER_PARSERS[schema[col]] for col in numeric_columns}
        )
        tables[name] = typed.withColumns(
            {"file_path": F.col("source_file"), "place": position}
        )
    return tables


def _prepare_for_storage(
    name: str, df: DataFrame, arrivals: DataFrame, first_id: int
) -> DataFrame:
    """Add `received_at`, `row_id` and, for partitioned tables, `week`.

    `row_id` increases with arrival time, file path and `place`. Each file is allocated an ID
    range, so only the file list is sorted, avoiding a global sort of the rows.
    """
    id_counts = df.groupBy("file_path").agg((F.max("place") + 1).alias("ids"))
    order = ["received_at", "file_path"]
    # Force a sort-merge join: Spark underestimates a narrow projection and would broadcast it.
    files = id_counts.join(arrivals.select(*order).hint("merge"), "file_path")
    id_offsets = materialize(
        running_totals(files, [], order, ["ids"]).select(*order, "ids_before")
    )
    joined = lookup(df, id_offsets, ["file_path"], spread_by=["place"])
    with_ids = joined.withColumn(
        "row_id", first_id + F.col("ids_before") + F.col("place")
    )
    if name not in _LAYOUTS:
        return with_ids
    return with_ids.withColumn(
        "week", week_partition_name(parse_date(F.col("shift_date")))
    )
