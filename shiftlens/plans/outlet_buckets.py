"""Shifts bucketed by outlet, for when the set of assigned outlets is too large to broadcast.

Assignments change weekly and apply to all weeks, so the full history is joined to them repeatedly.
With bucketing, each join shuffles only the outlet codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from shiftlens.plans.enrich import prepare_shifts
from shiftlens.sources.buckets import BucketedTable
from shiftlens.sources.tables import read_table
from shiftlens.workspace import resolve_output_folder


class ShiftsByOutlet:
    """A copy of the raw shifts in `folder`, bucketed by outlet, with skewed outlets split."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BucketedTable(spark, folder, "shifts_by_outlet", "outlet_code")

    def store(self, raw: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the table with `raw`. The default bucket count scales with the input size."""
        self._table.store(raw, ["row_id"], buckets)

    def enriched(self, assignments: DataFrame) -> DataFrame:
        """Return the stored shifts enriched as in `load_enriched`, using the given assignments."""
        outlets = _outlets(assignments).withColumn("_found", lit(1))
        joined = prepare_shifts(self._table.lookup(outlets, "left").drop("received_at"))
        return joined.withColumn("is_assigned", zeroifnull("_found")).drop("_found")

    def at_assigned_outlets(self, assignments: DataFrame) -> DataFrame:
        """Return the raw shifts whose outlet is in `assignments`, using a null-safe semi join."""
        return self._table.lookup(_outlets(assignments), "semi", nulls_match=True)


def run_enrich_bucketed_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the shifts bucketed by outlet and enrich them without reshuffling them."""
    bucketed = ShiftsByOutlet(
        spark, resolve_output_folder(spark, output_dir, "enrich_bucketed_shifts")
    )
    bucketed.store(read_table(spark, data_dir, "shifts"))
    return bucketed.enriched(read_table(spark, data_dir, "assignments"))


def _outlets(assignments: DataFrame) -> DataFrame:
    return assignments.select("outlet_code").distinct()
