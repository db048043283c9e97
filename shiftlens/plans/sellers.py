"""Seller deduplication, attribute history and workload reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    pmod,
    posexplode,
    row_number,
    struct,
    try_divide,
)

from shiftlens.functions import staffing, text
from shiftlens.functions.dates import (
    SECONDS_PER_DAY,
    clock_seconds,
    file_week,
    week_start,
)
from shiftlens.operators.grouping import bit_set, keep_first, keep_latest, sum_or_zero
from shiftlens.operators.reshape import drop_null_rows, map_columns
from shiftlens.operators.tasks import reduce_in_bounded_tasks
from shiftlens.operators.timelines import trim_overlaps
from shiftlens.plans.enrich import load_sellers, load_shifts
from shiftlens.schemas import SELLER_COLUMNS, SHIFT_KEY
from shiftlens.sources.tables import publish, read_table
from shiftlens.workspace import resolve_output_folder

TRACKED_COLUMNS = ("contract_type", "weekly_hours", "seller_status")

log = logging.getLogger(__name__)


def normalize_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Set sentinels to null and strip the float suffix from `seller_code`. Blanks are preserved."""
    code = text.strip_float_suffix(col("seller_code"))
    return map_columns(raw_sellers, SELLER_COLUMNS, text.marker_to_null).withColumn(
        "seller_code", code
    )


def deduplicate_seller_versions(raw_sellers: DataFrame) -> DataFrame:
    """Normalize and deduplicate seller rows, keeping the first by source file and row."""
    sellers = normalize_sellers(raw_sellers)
    return keep_first(
        sellers, list(SELLER_COLUMNS), ["source_file", "source_row", "row_id"]
    )


def count_seller_versions(raw_sellers: DataFrame) -> DataFrame:
    """Count raw seller rows as `rows_before` and distinct versions as `rows_after`."""
    versions = normalize_sellers(raw_sellers).groupBy(*SELLER_COLUMNS).count()
    return versions.agg(
        sum_or_zero("count").alias("rows_before"), count("*").alias("rows_after")
    )


def seller_history(sellers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged `TRACKED_COLUMNS`.

    A snapshot takes effect in the week in its file name, even if it arrives late. Rows are first
    deduplicated by seller and week, so window partitions hold at most one row per week.
    """
    snapshots = sellers.withColumn("valid_from", file_week(col("source_file")))
    keys = ["seller_code", "valid_from"]
    window = Window.partitionBy("seller_code").orderBy("valid_from")
    attributes = struct(*TRACKED_COLUMNS)
    return (
        keep_latest(snapshots.dropna(subset=keys), keys, ["received_at", "row_id"])
        .withColumn("is_change", ~attributes.eqNullSafe(lag(attributes).over(window)))
        .filter("is_change")
        .select(
            "seller_code",
            row_number().over(window).alias("version_no"),
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            *TRACKED_COLUMNS,
        )
    )


def seller_scorecard(shifts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each seller's name, required shifts, total and covered absences, and substitutions."""
    is_planned = col("role") == 0
    roles = posexplode(array("planned_seller", "substitute_seller"))
    metrics = (
        shifts.filter(staffing.is_required())
        .select("absence_code", "substitute_seller", roles.alias("role", "seller_code"))
        .dropna(subset="seller_code")
        .groupBy("seller_code")
        .agg(
            count_if(is_planned).alias("planned_shifts"),
            count_if(is_planned & staffing.is_absent()).alias("absences"),
            count_if(is_planned & staffing.is_covered_absence()).alias(
                "covered_absences"
            ),
            count_if(~is_planned).alias("substitutions"),
        )
    )
    latest = keep_latest(sellers, ["seller_code"], ["received_at", "row_id"])
    return metrics.join(
        latest.select("seller_code", "seller_name"), "seller_code", "left"
    ).select(
        "seller_code",
        "seller_name",
        "planned_shifts",
        "absences",
        "covered_absences",
        try_divide("absences", "planned_shifts").alias("absence_rate"),
        "substitutions",
    )


def seller_weekly_hours(shifts: DataFrame) -> DataFrame:
    """Compute hours and days worked per seller and week, without double-counting overlaps.

    An end time before the start time marks an overnight shift, attributed to the week it starts in.
    """
    worked_shifts = drop_null_rows(
        shifts.select(
            staffing.worker().alias("seller_code"),
            "shift_date",
            clock_seconds(col("start_time")).alias("start"),
            clock_seconds(col("end_time")).alias("end"),
        )
    )
    start_offset = F.weekday("shift_date") * SECONDS_PER_DAY + col("start")
    keys = ["seller_code", "week_start"]
    intervals = worked_shifts.select(
        "seller_code",
        week_start(col("shift_date")).alias("week_start"),
        start_offset.alias("begins"),
        (start_offset + pmod(col("end") - col("start"), SECONDS_PER_DAY)).alias("ends"),
    )
    weekday = (col("begins") / SECONDS_PER_DAY).cast("int")
    return (
        trim_overlaps(intervals, keys, "begins", "ends")
        .groupBy(*keys)
        .agg(
            (F.sum("length") / 3600).alias("worked_hours"),
            bit_count(bit_set(weekday)).cast("bigint").alias("worked_days"),
        )
    )


def double_booked_sellers(shifts: DataFrame) -> DataFrame:
    """Return sellers scheduled at multiple outlets in the same shift."""
    booking_keys = ["seller_code", "shift_date", "shift"]

    def find_conflicts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*booking_keys, "outlet_code")
            .agg(bool_or("stands_in").alias("stands_in"))
            .groupBy(*booking_keys)
            .agg(
                count("*").alias("outlets"),
                count_if("stands_in").alias("as_substitute"),
                F.min("outlet_code").alias("first_outlet"),
                F.max("outlet_code").alias("last_outlet"),
            )
            .filter(col("outlets") > 1)
        )

    bookings = (
        shifts.withColumn("seller_code", staffing.worker())
        .dropna(subset=["seller_code", *SHIFT_KEY])
        .select(
            *booking_keys, "outlet_code", staffing.has_substitute().alias("stands_in")
        )
    )
    return reduce_in_bounded_tasks(bookings, "seller_code", find_conflicts)


def run_dedup_keep_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first occurrence of each seller version, and the row counts before and after."""
    folder = resolve_output_folder(spark, output_dir, "dedup_keep_first")
    raw_sellers = read_table(spark, data_dir, "sellers").drop("received_at")
    versions = publish(
        deduplicate_seller_versions(raw_sellers), folder, "seller_versions"
    )
    counts = raw_sellers.agg(count("*").alias("rows_before")).withColumn(
        "rows_after", versions.agg(count("*")).scalar()
    )
    log.info("%d seller rows became %d", *publish(counts, folder, "row_counts").first())
    return versions


def run_seller_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each seller's contract and status."""
    folder = resolve_output_folder(spark, output_dir, "seller_history")
    return publish(
        seller_history(load_sellers(spark, data_dir)), folder, "seller_history"
    )


def run_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's planned shifts, absence rate, covered absences and substitutions."""
    return seller_scorecard(load_shifts(spark, data_dir), load_sellers(spark, data_dir))


def run_seller_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours worked per seller and week."""
    return seller_weekly_hours(load_shifts(spark, data_dir))


def run_double_booked_sellers(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Find sellers scheduled at two or more outlets in the same shift."""
    return double_booked_sellers(load_shifts(spark, data_dir, days))
