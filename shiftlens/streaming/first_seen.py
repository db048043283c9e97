"""Streaming deduplication jobs that emit only the first occurrence of each record."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftlens.functions.staffing import is_required, is_uncovered_absence
from shiftlens.operators.joins import KeySet
from shiftlens.plans.enrich import load_assignments, prepare_shifts
from shiftlens.plans.sellers import normalize_sellers
from shiftlens.schemas import SELLER_COLUMNS
from shiftlens.streaming.feeds import stream_table
from shiftlens.streaming.job import StreamJob
from shiftlens.workspace import cached, resolve_output_folder

_ALERT_KEY = {
    "outlet_code": "bigint",
    "shift_date": "date",
    "shift": "string",
    "planned_seller": "string",
}


def deduplicate_stream(stream_df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Emit each distinct combination of `keys` once, in the micro-batch where it first appears.

    Spark's stateful deduplication shuffles all duplicates of a row to one task. To limit skew,
    each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    keys_df = stream_df.select(*keys)
    return keys_df.mapInArrow(deduplicate_batches, keys_df.schema).dropDuplicates()


class NewSellerVersions(StreamJob):
    """Store each distinct version of a seller's attributes once, dropping later duplicates."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._versions = self._table("seller_versions", SELLER_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(normalize_sellers(stream_df), SELLER_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._versions.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._versions.read()


class UncoveredAlerts(StreamJob):
    """Emit one alert per required shift reported with an absence and no substitute.

    Resent files do not create duplicate alerts, and alerts are not retracted if the shift is later
    covered. Assignments are read once, when the job is created.
    """

    def __init__(self, spark: SparkSession, output_dir: str, assignments: DataFrame):
        super().__init__(spark, output_dir)
        self._assigned = KeySet(assignments, ["outlet_code"])
        self._alerts = self._table("alerts", {**_ALERT_KEY, "is_assigned": "int"})

    def transform(self, stream_df: DataFrame) -> DataFrame:
        should_alert = (
            col("outlet_code").isNotNull() & is_uncovered_absence() & is_required()
        )
        return deduplicate_stream(
            prepare_shifts(stream_df).filter(should_alert), _ALERT_KEY
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch: the join may read it twice, but the state must be updated only once.
        with cached(batch_df) as alerts_df:
            flagged_df = self._assigned.mark(
                alerts_df, "is_assigned", spread_by=list(_ALERT_KEY)
            )
            self._alerts.write(flagged_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


def run_stream_dedup_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming weekly seller lists and store only new seller versions."""
    job = NewSellerVersions(
        spark, resolve_output_folder(spark, output_dir, "stream_dedup_sellers")
    )
    return job.catch_up(stream_table(spark, data_dir, "sellers"))


def run_stream_uncovered_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert for each required shift that arrives with an uncovered absence."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_uncovered_alerts")
    job = UncoveredAlerts(spark, job_dir, load_assignments(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "shifts"))
