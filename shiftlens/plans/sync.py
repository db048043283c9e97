"""Incremental sync of staged tables with a drop folder, including overwrites and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from shiftlens.functions.dates import file_week
from shiftlens.layout import DEFAULT_LAYOUT, WorkbookLayout
from shiftlens.plans.incremental import ROW_COUNTS
from shiftlens.plans.ingest import (
    decode_for_staging,
    staged_columns,
    staging_summary,
    tables_to_stage,
)
from shiftlens.sources import workbooks
from shiftlens.sources.batches import (
    BatchTable,
    week_partition_name,
    collect_distinct_weeks,
)
from shiftlens.sources.files import compute_file_digests, read_files
from shiftlens.workspace import cached, materialize_as_table

ADDED = "added"
REMOVED = "removed"
REPLACED = "replaced"
UNCHANGED = "unchanged"

_FILE_METADATA_COLUMNS = {
    "file_path": "string",
    "size_bytes": "bigint",
    "received_at": "timestamp_ntz",
}
_STATUS_COLUMNS = {"status": "string", "reason": "string"}
_MANIFEST_COLUMNS = {
    **_FILE_METADATA_COLUMNS,
    "sha256": "string",
    **_STATUS_COLUMNS,
    "week": "string",
    "stored_by": "int",
}


class FolderSync:
    """Keep three staged Parquet tables in `output_dir` equal to a full ingest of a changing folder.

    The tables are partitioned by the week in the file name. A run writes new copies of only the
    changed partitions, then a manifest that maps each file to the batch containing its partition.
    Writing the manifest commits the run, so an interruption never loses or duplicates rows.
    Concurrent runs are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        layout: WorkbookLayout = DEFAULT_LAYOUT,
    ):
        self._spark = spark
        self._layout = layout
        self._manifest = BatchTable(spark, output_dir, "manifest", _MANIFEST_COLUMNS)
        self._tables = {
            name: BatchTable(
                spark,
                output_dir,
                f"synced_{name}",
                {**columns, "week": "string"},
                "week",
            )
            for name, columns in staged_columns(layout).items()
        }

    def run(self, input_dir: str) -> DataFrame:
        """Sync with `input_dir`, and return each `file_path` with its `change` since the last run.

        A file is not read if its size and timestamp are unchanged, nor decoded if its hash matches.
        """
        files = materialize_as_table(self._compare(input_dir))
        if not files.filter(col("was_opened") | (col("change") == REMOVED)).isEmpty():
            self._apply(files, input_dir)
        return files.select("file_path", "change")

    def tables(self) -> dict[str, DataFrame]:
        """Return the staged `shifts`, `assignments` and `sellers` as of the last committed run."""
        partitions = self._pieces()
        return {
            name: table.read_pieces(partitions).drop("week")
            for name, table in self._tables.items()
        }

    def rejected_files(self) -> DataFrame:
        """Return the folder's rejected workbooks with their status and reason."""
        rejected = self._manifest.read_last().filter(col("status") != workbooks.OK)
        return rejected.select("file_path", *_STATUS_COLUMNS)

    def measure(self, changes: DataFrame) -> DataFrame:
        """Add each file's status, per-table row counts and total `text_length` to a run's result."""
        row_counts = (
            F.sum(when(col("table_name") == name, col("row_count"))).alias(count_name)
            for name, count_name in ROW_COUNTS.items()
        )
        per_file = staging_summary(self.tables()).groupBy(
            col("source_file").alias("file_path")
        )
        metrics = per_file.agg(*row_counts, F.sum("text_length").alias("text_length"))
        statuses = self._manifest.read_last().select("file_path", "status")
        with_status = changes.join(statuses, "file_path", "left")
        return with_status.join(metrics, "file_path", "left").fillna(0)

    def _compare(self, input_dir: str) -> DataFrame:
        """Diff the folder listing against the manifest, and label each file with its `change`."""
        listing = workbooks.list_workbooks(self._spark, input_dir)
        manifest = self._manifest.read_last()
        files_to_hash = materialize_as_table(
            listing.join(manifest, list(_FILE_METADATA_COLUMNS), "left_anti")
        )
        digests = compute_file_digests(read_files(files_to_hash, input_dir)).drop(
            "size_bytes"
        )
        previous = manifest.select(
            "file_path", col("sha256").alias("old"), *_STATUS_COLUMNS, "stored_by"
        )
        change_type = (
            when(isnull("size_bytes"), REMOVED)
            .when(isnull("old"), ADDED)
            .when(col("sha256") != col("old"), REPLACED)
            .otherwise(UNCHANGED)
        )
        return (
            listing.join(digests, "file_path", "left")
            .join(previous, "file_path", "full")
            .withColumns({"change": change_type, "was_opened": isnotnull("sha256")})
            .withColumn("sha256", coalesce("sha256", "old"))
            .withColumn("week", week_partition_name(file_week(col("file_path"))))
        )

    def _apply(self, files: DataFrame, input_dir: str) -> None:
        batch_id = self._manifest.next_batch()
        changed = files.filter(col("change") != UNCHANGED)
        incoming = changed.filter(col("change") != REMOVED)
        changed_paths = changed.select(col("file_path").alias("source_file"))
        weeks = collect_distinct_weeks(changed)
        stale_partitions = [
            (stored_by, week) for stored_by, week in self._pieces() if week in weeks
        ]
        with cached(
            decode_for_staging(read_files(incoming, input_dir), self._layout)
        ) as pages:
            for name, df in tables_to_stage(pages, self._layout).items():
                table = self._tables[name]
                unchanged_rows = table.read_pieces(stale_partitions).join(
                    changed_paths, "source_file", "left_anti"
                )
                new_rows = df.withColumn(
                    "week", week_partition_name(file_week(col("source_file")))
                )
                table.write(unchanged_rows.unionByName(new_rows), batch_id)
            statuses = workbooks.get_file_statuses(pages).select(
                "file_path", *_STATUS_COLUMNS
            )
            current_files = files.filter(col("change") == UNCHANGED).unionByName(
                incoming.drop(*_STATUS_COLUMNS).join(statuses, "file_path")
            )
            stored_by = when(col("week").isin(weeks), batch_id).otherwise(
                col("stored_by")
            )
            self._manifest.write(
                current_files.withColumn("stored_by", stored_by), batch_id
            )

    def _pieces(self) -> list[tuple[int, str]]:
        """Collect the current (batch ID, week) partitions. The date range bounds the result size."""
        return (
            self._manifest.read_last().select("stored_by", "week").distinct().collect()
        )
