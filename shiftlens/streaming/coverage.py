"""Streaming jobs that incrementally update coverage counts as rosters arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shiftlens.functions import staffing
from shiftlens.functions.dates import week_start
from shiftlens.operators.grouping import keep_latest
from shiftlens.plans.enrich import prepare_shifts
from shiftlens.schemas import SHIFT_KEY
from shiftlens.sources.batches import (
    WeeklyLog,
    week_partition_name,
    collect_distinct_weeks,
)
from shiftlens.streaming.feeds import stream_table
from shiftlens.streaming.job import StreamJob
from shiftlens.workspace import cached, resolve_output_folder

_DAILY_COUNTS = ("required_shifts", "unplanned", "absent_covered", "absent_uncovered")
_WEEKLY_COUNTS = ("required_shifts", "unplanned", "absent_uncovered")
_WEEKLY_KEY = {"week_start": "date", "segment": "string"}
_VERSION_ORDER = {"received_at": "timestamp_ntz", "row_id": "bigint"}


class DailyCoverage(StreamJob):
    """Count required, unplanned and absent shifts per day and segment, including duplicates.

    The state is only one row per day and segment, so each micro-batch writes the whole table.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        count_columns = dict.fromkeys(_DAILY_COUNTS, "bigint")
        columns = {"shift_date": "date", "segment": "string", **count_columns}
        self._counts = self._table("daily_coverage", columns)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        required_df = prepare_shifts(stream_df).filter(staffing.is_required())
        return required_df.groupBy("shift_date", "segment").agg(
            count("*").alias("required_shifts"),
            count_if(staffing.is_unplanned()).alias("unplanned"),
            count_if(staffing.is_covered_absence()).alias("absent_covered"),
            count_if(staffing.is_uncovered_absence()).alias("absent_uncovered"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read_last()


class CurrentCoverage(StreamJob):
    """Compute weekly coverage from the latest version of each shift, regardless of arrival order.

    Each micro-batch appends its versions to a compacted log and looks up prior versions of the same
    shifts in the affected weeks only. It then retracts their counts and adds the latest versions'.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        version_columns = {
            "outlet_code": "bigint",
            "shift": "string",
            "shift_date": "date",
            **_VERSION_ORDER,
            **_WEEKLY_KEY,
            **dict.fromkeys(_WEEKLY_COUNTS, "int"),
        }
        count_columns = {**_WEEKLY_KEY, **dict.fromkeys(_WEEKLY_COUNTS, "bigint")}
        self._versions = WeeklyLog(
            spark, output_dir, "shift_versions", version_columns, _get_latest_versions
        )
        self._counts = self._table("weekly_coverage", count_columns)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_required = col("is_required")
        shifts_df = prepare_shifts(stream_df).filter(staffing.has_shift_key())
        return shifts_df.select(
            *SHIFT_KEY,
            *_VERSION_ORDER,
            week_start(col("shift_date")).alias("week_start"),
            "segment",
            is_required.alias("required_shifts"),
            (is_required * staffing.flag(staffing.is_unplanned())).alias("unplanned"),
            (is_required * staffing.flag(staffing.is_uncovered_absence())).alias(
                "absent_uncovered"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._counts.read_last(before=batch_id)
        with cached(
            _get_latest_versions(batch_df).withColumn(
                "week", week_partition_name(col("week_start"))
            )
        ) as incoming_df:
            self._versions.append(incoming_df, batch_id)
            counts_df = (
                previous_df.unionByName(
                    self._changes(incoming_df, batch_id).select(*previous_df.columns)
                )
                .groupBy(*_WEEKLY_KEY)
                .agg(*(F.sum(name).alias(name) for name in _WEEKLY_COUNTS))
            )
            self._counts.write(counts_df.filter(col("required_shifts") > 0), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read_last()

    def current_shifts(self) -> DataFrame:
        """Return the latest version of each shift, with its contribution to each count."""
        return _get_latest_versions(
            self._versions.read(before=self._counts.next_batch())
        ).drop("week")

    def _changes(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return count deltas for incoming shifts: latest versions plus negated previous ones."""
        history_df = self._versions.read(
            collect_distinct_weeks(incoming_df), before=batch_id
        )
        previous_df = _get_latest_versions(
            history_df.join(incoming_df, list(SHIFT_KEY), "left_semi")
        )
        retractions_df = previous_df.withColumns(
            {name: -col(name) for name in _WEEKLY_COUNTS}
        )
        return _get_latest_versions(incoming_df.unionByName(previous_df)).unionByName(
            retractions_df
        )


def run_stream_daily_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily counts of required, unplanned and absent shifts per segment."""
    job = DailyCoverage(
        spark, resolve_output_folder(spark, output_dir, "stream_daily_coverage")
    )
    return job.catch_up(stream_table(spark, data_dir, "shifts"))


def run_stream_current_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly coverage, with corrected shifts superseding their earlier versions."""
    job = CurrentCoverage(
        spark, resolve_output_folder(spark, output_dir, "stream_current_coverage")
    )
    return job.catch_up(stream_table(spark, data_dir, "shifts"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_latest(versions, SHIFT_KEY, list(_VERSION_ORDER))
