"""Streaming jobs that ingest workbooks or individual sheet rows into a shifts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftlens.functions.dates import file_week
from shiftlens.layout import DEFAULT_LAYOUT, RosterSheet, WorkbookLayout
from shiftlens.plans.enrich import prepare_shifts
from shiftlens.plans.sheet_grids import SHORT_SHIFT_COLUMNS
from shiftlens.schemas import TABLE_SCHEMAS
from shiftlens.sources import sheet_rows, workbooks
from shiftlens.sources.batches import (
    WeeklyLog,
    week_partition_name,
    collect_distinct_weeks,
)
from shiftlens.sources.files import repartition_small_scan
from shiftlens.streaming.feeds import stream_table
from shiftlens.streaming.job import StreamJob
from shiftlens.workspace import cached, resolve_output_folder

_ROW_KEY = ["source_file", "row_no"]


class WorkbookIngest(StreamJob):
    """Ingest cleaned shifts from workbooks, recording invalid files without failing the stream."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        layout: WorkbookLayout = DEFAULT_LAYOUT,
    ):
        super().__init__(spark, output_dir)
        self._layout = layout
        type_overrides = {
            "outlet_code": "bigint",
            "shift_date": "date",
            "is_required": "int",
        }
        rejection_columns = dict.fromkeys(("file_path", "status", "reason"), "string")
        self._shifts = self._table("shifts", {**SHORT_SHIFT_COLUMNS, **type_overrides})
        self._rejected = self._table("rejected_files", rejection_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        roster = self._layout.roster
        decoded_df = workbooks.decode(
            repartition_small_scan(batch_df), self._layout, [roster.name]
        )
        with cached(decoded_df) as pages_df:
            self._rejected.write(workbooks.rejected_files(pages_df), batch_id)
            self._shifts.write(
                prepare_shifts(workbooks.shift_rows(pages_df, roster)), batch_id
            )

    def result(self) -> DataFrame:
        return self._shifts.read()

    def rejected_files(self) -> DataFrame:
        """Return the files that could not be ingested, with their status and reason."""
        return self._rejected.read()


class SheetRowIngest(StreamJob):
    """Ingest raw shifts from sheet rows, handling duplicates and late-arriving headers.

    Rows are deduplicated using Spark's state store. A log, partitioned by the week in the file name,
    buffers header rows and data rows that arrive before their headers. Each pending row is written
    once and, unlike stream-stream join state, is evicted after its headers arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        roster: RosterSheet = DEFAULT_LAYOUT.roster,
    ):
        super().__init__(spark, output_dir)
        self._roster = roster
        self._is_header = col("row_no") <= roster.label_row
        self._kept = WeeklyLog(
            spark, output_dir, "kept_rows", TABLE_SCHEMAS["sheet_rows"], self._needed
        )
        self._shifts = self._table("shifts", SHORT_SHIFT_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        roster_df = stream_df.filter(col("sheet") == self._roster.name).dropDuplicates(
            _ROW_KEY
        )
        return roster_df.withColumn(
            "week", week_partition_name(file_week(col("source_file")))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df:
            buffered_df = self._kept.read(
                collect_distinct_weeks(incoming_df), before=batch_id
            )
            with cached(
                self._headers(incoming_df.unionByName(buffered_df))
            ) as headers_df:
                self._kept.append(self._needed(incoming_df, headers_df), batch_id)
                data_df = incoming_df.unionByName(self._needed(buffered_df)).filter(
                    ~self._is_header
                )
                self._shifts.write(
                    sheet_rows.unpivot_lines(data_df, headers_df, self._roster),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self._shifts.read()

    def waiting_lines(self) -> DataFrame:
        """Return the buffered roster rows that are still missing one or both header rows."""
        buffered_df = self._kept.read(before=self._shifts.next_batch())
        return self._needed(buffered_df).filter(~self._is_header).drop("week")

    def _headers(self, df: DataFrame) -> DataFrame:
        return sheet_rows.extract_roster_headers(
            df.filter(self._is_header), self._roster
        )

    def _needed(self, df: DataFrame, headers_df: DataFrame | None = None) -> DataFrame:
        """Return header rows and rows lacking full headers in `headers_df` (default: from `df`)."""
        known_headers_df = self._headers(df) if headers_df is None else headers_df
        resolved_files_df = known_headers_df.filter(
            col("status") != sheet_rows.HEADERLESS
        ).select("source_file")
        pending_df = sheet_rows.join_file_metadata(
            df.filter(~self._is_header), resolved_files_df, "left_anti"
        )
        return df.filter(self._is_header).unionByName(pending_df)


def run_stream_ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the cleaned shifts from each new workbook to the shifts table."""
    job = WorkbookIngest(
        spark, resolve_output_folder(spark, output_dir, "stream_ingest_workbooks")
    )
    return job.catch_up(stream_table(spark, data_dir, "workbooks"))


def run_stream_sheet_rows_to_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of decoded sheet rows into the shifts table."""
    job = SheetRowIngest(
        spark, resolve_output_folder(spark, output_dir, "stream_sheet_rows_to_shifts")
    )
    return job.catch_up(stream_table(spark, data_dir, "sheet_rows"))
