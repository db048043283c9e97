"""Approximate distinct counts of active sellers from weekly HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from shiftlens.functions.dates import week_start
from shiftlens.functions.staffing import worker
from shiftlens.plans.enrich import load_shifts
from shiftlens.profiling.sketches import distinct_sketch, merge_salt, hash_for_sketch
from shiftlens.sources.tables import publish
from shiftlens.workspace import resolve_output_folder


def weekly_summaries(shifts: DataFrame) -> DataFrame:
    """Count worked shifts and build an HLL sketch of their sellers, per segment and week."""
    return (
        shifts.select(
            "segment",
            week_start(col("shift_date")).alias("week_start"),
            hash_for_sketch(worker()).alias("worker"),
        )
        .groupBy(merge_salt(), "segment", "week_start")
        .agg(
            count("worker").alias("shifts"), distinct_sketch("worker").alias("sellers")
        )
        .groupBy("segment", "week_start")
        .agg(
            F.sum("shifts").alias("worked_shifts"),
            hll_union_agg("sellers").alias("sellers"),
        )
        .filter(col("week_start").isNotNull() & (col("worked_shifts") > 0))
    )


def active_sellers(summaries: DataFrame) -> DataFrame:
    """Estimate weekly and rolling four-week distinct sellers using only the weekly summaries."""
    is_current_week = col("weeks_on") == 0
    window_end_week = date_add("week_start", 7 * col("weeks_on")).alias("week_start")
    return (
        summaries.withColumn("weeks_on", explode(lit([0, 1, 2, 3])))
        .groupBy("segment", window_end_week)
        .agg(
            F.max(when(is_current_week, col("worked_shifts"))).alias("worked_shifts"),
            F.max(when(is_current_week, hll_sketch_estimate("sellers"))).alias(
                "sellers_week"
            ),
            hll_sketch_estimate(hll_union_agg("sellers")).alias("sellers_four_weeks"),
        )
        .filter(col("worked_shifts").isNotNull())
    )


def run_approx_active_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish weekly summaries, and estimate each segment's active sellers from them."""
    folder = resolve_output_folder(spark, output_dir, "approx_active_sellers")
    summaries = publish(
        weekly_summaries(load_shifts(spark, data_dir)), folder, "weekly_summaries"
    )
    return active_sellers(summaries)
