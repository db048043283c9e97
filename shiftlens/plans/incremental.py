"""Incremental weekly ingest that reads only unprocessed workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shiftlens.layout import DEFAULT_LAYOUT, WorkbookLayout
from shiftlens.plans.ingest import decode_for_staging, staged_columns, tables_to_stage
from shiftlens.sources import workbooks
from shiftlens.sources.batches import BatchTable
from shiftlens.sources.files import read_files
from shiftlens.workspace import cached, materialize

_LOG_COLUMNS = {
    "file_path": "string",
    "run_no": "int",
    "status": "string",
    "reason": "string",
}
ROW_COUNTS = {
    "shifts": "shift_rows",
    "assignments": "assignment_rows",
    "sellers": "seller_rows",
}


class IncrementalIngest:
    """Maintains three staged Parquet tables in `output_dir` and a log of all processed files.

    Each run writes one batch per table, then commits by writing a batch to the log. Readers ignore
    uncommitted rows, and the next run reuses the batch number and overwrites them, so an
    interrupted run never loses or duplicates data. Concurrent runs are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        layout: WorkbookLayout = DEFAULT_LAYOUT,
    ):
        self._spark = spark
        self._layout = layout
        self._log = BatchTable(spark, output_dir, "ingest_log", _LOG_COLUMNS)
        self._tables = {
            name: BatchTable(spark, output_dir, name, columns)
            for name, columns in staged_columns(layout).items()
        }

    def run(self, input_dir: str, run_no: int | None = None) -> None:
        """Ingest any workbooks in `input_dir` whose names are not yet in the log.

        They are logged under `run_no`, which defaults to the batch number. Only runs that find new
        files advance the batch number.
        """
        listing = workbooks.list_workbooks(self._spark, input_dir)
        new_files = materialize(
            listing.join(self._log.read(), "file_path", "left_anti")
        )
        if new_files.isEmpty():
            return
        batch = self._log.next_batch()
        with cached(
            decode_for_staging(read_files(new_files, input_dir), self._layout)
        ) as pages:
            for name, df in tables_to_stage(pages, self._layout).items():
                self._tables[name].write(df, batch)
            run_no_col = lit(batch if run_no is None else run_no)
            self._log.write(
                workbooks.get_file_statuses(pages).withColumn("run_no", run_no_col),
                batch,
            )

    def table(self, name: str) -> DataFrame:
        """Read the staged `shifts`, `assignments` or `sellers` from all committed runs."""
        return self._tables[name].read(self._log.batches())

    def log(self) -> DataFrame:
        """Return each file's run number, status, reason and row count per staged table."""
        report = self._log.read()
        for name, count_column in ROW_COUNTS.items():
            by_file = self.table(name).groupBy(col("source_file").alias("file_path"))
            report = report.join(
                by_file.agg(count("*").alias(count_column)), "file_path", "left"
            )
        return report.fillna(0, list(ROW_COUNTS.values()))
