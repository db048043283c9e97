"""Outlet master data, assignment history and staffing gap reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from shiftlens.functions.dates import file_week, week_start
from shiftlens.functions.staffing import is_required, is_unstaffed
from shiftlens.operators.grouping import top_per_group
from shiftlens.operators.joins import KeySet, lookup
from shiftlens.plans.enrich import load_assignments, load_shifts
from shiftlens.sources.tables import publish
from shiftlens.workspace import materialize, resolve_output_folder

DESCRIPTION = ("outlet_name", "outlet_type", "town", "agency", "operating_days")


def outlet_master(shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each outlet's latest attributes, roster date range and assigned seller count.

    The latest row is determined by `shift_date`, with ties broken by `received_at`, then `row_id`.
    """
    outlet_record = struct("shift_date", "received_at", "row_id", *DESCRIPTION)
    outlets = (
        shifts.dropna(subset="outlet_code")
        .groupBy("outlet_code", "operating_days")
        .agg(
            F.max(outlet_record).alias("latest"),
            F.min("shift_date").alias("first_date"),
        )
        .groupBy("outlet_code")
        .agg(
            F.max("latest").alias("latest"),
            F.min("first_date").alias("first_date"),
            count("operating_days").alias("day_patterns"),
        )
    )
    seller_counts = assignments.groupBy("outlet_code").agg(
        count_distinct("seller_code").alias("n")
    )
    return outlets.join(seller_counts, "outlet_code", "left").select(
        "outlet_code",
        *(f"latest.{name}" for name in DESCRIPTION),
        "first_date",
        col("latest.shift_date").alias("last_date"),
        "day_patterns",
        zeroifnull("n").alias("assigned_sellers"),
    )


def worst_staffed_outlets(
    shifts: DataFrame, assignments: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each agency's top `limit` assigned outlets by number of unstaffed required shifts."""
    keys = ["agency", "outlet_code"]
    understaffed = (
        shifts.filter(is_required())
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("required_shifts"),
            count_if(is_unstaffed()).alias("unstaffed"),
        )
        .filter(col("unstaffed") > 0)
    )
    assigned = KeySet(assignments, ["outlet_code"]).matching(
        understaffed, spread_by=["agency"]
    )
    rank_order = [desc("unstaffed"), "required_shifts", "outlet_code"]
    return top_per_group(assigned, ["agency"], rank_order, limit).select(
        "agency",
        "position",
        "outlet_code",
        "required_shifts",
        "unstaffed",
        (col("unstaffed") / col("required_shifts")).alias("unstaffed_ratio"),
    )


def unstaffed_streaks(shifts: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of fully unstaffed operating days per outlet; closed days do not end a streak.

    Shifts are first aggregated by outlet and day, so window partitions hold at most one row per day.
    """
    window = Window.partitionBy("outlet_code")
    return (
        shifts.filter(is_required())
        .dropna(subset="outlet_code")
        .groupBy("outlet_code", "shift_date")
        .agg(bool_and(is_unstaffed()).alias("is_dark"))
        .withColumn(
            "streak", count_if(~col("is_dark")).over(window.orderBy("shift_date"))
        )
        .withColumn(
            "is_last", lead("shift_date").over(window.orderBy("shift_date")).isNull()
        )
        .filter("is_dark")
        .groupBy("outlet_code", "streak")
        .agg(
            F.min("shift_date").alias("first_date"),
            F.max("shift_date").alias("last_date"),
            count("*").alias("dark_days"),
            bool_or("is_last").alias("is_ongoing"),
        )
        .filter(col("dark_days") >= min_days)
        .drop("streak")
    )


def missing_roster_weeks(shifts: DataFrame) -> DataFrame:
    """Return the weeks with no roster entry between each outlet's first and last rostered weeks."""
    prev_week = col("previous_listed")
    next_week = col("next_listed")
    weeks_apart = (datediff(next_week, prev_week) / 7).cast("int")
    return (
        shifts.select(
            "outlet_code", week_start(col("shift_date")).alias("previous_listed")
        )
        .dropna()
        .distinct()
        .withColumn(
            "next_listed",
            lead(prev_week).over(Window.partitionBy("outlet_code").orderBy(prev_week)),
        )
        .filter(weeks_apart > 1)
        .withColumn("weeks_on", explode(sequence(lit(1), weeks_apart - 1)))
        .withColumn("week_start", date_add(prev_week, 7 * col("weeks_on")))
        .select("outlet_code", "week_start", prev_week, next_week)
    )


def assignment_periods(assignments: DataFrame) -> DataFrame:
    """Collapse weekly assignments into continuous periods per outlet and seller.

    The week is parsed from the source file name, and weeks in which the outlet is not listed do not
    end a period. Both windows hold one row per week, regardless of the outlet's seller count.
    """
    outlet_week_keys = ["outlet_code", "week"]
    assignment_keys = ["outlet_code", "seller_code"]
    weekly_assignments = materialize(
        assignments.select(
            *assignment_keys, file_week(col("source_file")).alias("week")
        )
        .distinct()
        .dropna(subset=outlet_week_keys)
    )
    recency_window = Window.partitionBy("outlet_code").orderBy(desc("week"))
    outlet_weeks = (
        weekly_assignments.groupBy(*outlet_week_keys)
        .agg((count("seller_code") > 1).alias("is_shared"))
        .withColumn("lists_ago", row_number().over(recency_window) - 1)
    )
    week_rank = row_number().over(Window.partitionBy(*assignment_keys).orderBy("week"))
    return (
        lookup(
            weekly_assignments.dropna(),
            outlet_weeks,
            outlet_week_keys,
            spread_by=["seller_code"],
        )
        .withColumn("period", col("lists_ago") + week_rank)
        .groupBy(*assignment_keys, "period")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("listed_weeks"),
            count_if("is_shared").alias("shared_weeks"),
            (F.min("lists_ago") == 0).alias("is_current"),
        )
        .drop("period")
    )


def run_assignment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seller-to-outlet assignment periods from the weekly assignment sheets."""
    return assignment_periods(load_assignments(spark, data_dir))


def run_outlet_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's outlet table, overwriting the previous version."""
    outlets = outlet_master(
        load_shifts(spark, data_dir), load_assignments(spark, data_dir)
    )
    return publish(
        outlets,
        resolve_output_folder(spark, output_dir, "outlet_master"),
        "outlet_master",
    )


def run_worst_staffed_outlets(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Rank each agency's outlets by number of unstaffed required shifts."""
    shifts = load_shifts(spark, data_dir)
    return worst_staffed_outlets(shifts, load_assignments(spark, data_dir), limit)


def run_unstaffed_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive operating days on which an outlet was fully unstaffed."""
    return unstaffed_streaks(load_shifts(spark, data_dir))


def run_missing_roster_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each outlet's weekly roster history."""
    return missing_roster_weeks(load_shifts(spark, data_dir))
