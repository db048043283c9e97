"""Absence reports: counts, per-seller breakdowns, durations and substitute coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    to_date,
    unix_date,
)

from shiftlens.functions import staffing
from shiftlens.operators.grouping import group_sizes, keep_latest, with_total
from shiftlens.operators.timelines import as_of_join, with_spell_number
from shiftlens.plans.enrich import load_sellers, load_shifts


def absence_cover_counts(shifts: DataFrame) -> DataFrame:
    """Count uncovered absences, covered absences and shifts with no absence."""
    return shifts.agg(
        count_if(staffing.is_uncovered_absence()).alias("absent_uncovered"),
        count_if(staffing.is_covered_absence()).alias("absent_covered"),
        count_if(~staffing.is_absent()).alias("not_absent"),
    )


def shifts_by_segment_seller(shifts: DataFrame) -> DataFrame:
    """Count each planned seller's required shifts per segment, including absences."""
    required_shifts = shifts.filter(staffing.is_required())
    return group_sizes(required_shifts, ["segment", "planned_seller"], "shifts")


def absences_by_segment_seller(shifts: DataFrame) -> DataFrame:
    """Count each planned seller's absences on required shifts, per segment and reason."""
    absences = shifts.filter(staffing.is_absent() & staffing.is_required())
    return group_sizes(
        absences, ["segment", "absence_code", "planned_seller"], "shifts"
    )


def absence_spells(shifts: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Sessionize absent days into spells per seller and reason.

    With the default `max_gap_days`, a weekend does not split a spell.
    """
    keys = ["planned_seller", "absence_code"]
    absent_days = (
        shifts.filter(staffing.is_absent())
        .dropna(subset=["planned_seller", "shift_date"])
        .groupBy(*keys, "shift_date")
        .agg(bool_or(staffing.has_substitute()).alias("is_covered"))
    )
    return (
        with_spell_number(absent_days, keys, "shift_date", max_gap_days)
        .groupBy(*keys, "spell")
        .agg(
            F.min("shift_date").alias("first_date"),
            F.max("shift_date").alias("last_date"),
            count("*").alias("absent_days"),
            count_if("is_covered").alias("covered_days"),
        )
        .drop("spell")
    )


def absence_by_contract(shifts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute required-shift absence rates by seller contract and status as of roster arrival."""
    as_of_cols = ["seller_code", "received_at"]
    attribute_cols = ["contract_type", "seller_status"]
    planned_counts = (
        shifts.filter(~staffing.is_unplanned() & staffing.is_required())
        .withColumnRenamed("planned_seller", "seller_code")
        .groupBy(*as_of_cols)
        .agg(count("*").alias("shifts"), count_if(staffing.is_absent()).alias("absent"))
    )
    versions = keep_latest(sellers.dropna(subset="seller_code"), as_of_cols, ["row_id"])
    epoch_hour = 24 * unix_date(to_date("received_at")) + hour("received_at")
    joined_df = as_of_join(
        planned_counts,
        versions.select(*as_of_cols, *attribute_cols),
        *as_of_cols,
        period=epoch_hour,
    )
    return joined_df.groupBy(
        col("version").isNotNull().alias("is_listed"),
        *(f"version.{name}" for name in attribute_cols),
    ).agg(
        F.sum("shifts").alias("planned_shifts"),
        F.sum("absent").alias("absences"),
        (F.sum("absent") / F.sum("shifts")).alias("absence_rate"),
        count_distinct("seller_code").alias("sellers"),
    )


def run_absence_cover_counts(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Count covered absences, uncovered absences and all other shifts."""
    return absence_cover_counts(load_shifts(spark, data_dir, days))


def run_shifts_by_segment_seller(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Count each planned seller's required shifts per segment, with the overall total."""
    counts = shifts_by_segment_seller(load_shifts(spark, data_dir, days))
    return with_total(counts, "shifts", "all_shifts")


def run_sort_by_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shift counts sorted by segment and seller. Seller codes sort as strings."""
    counts = shifts_by_segment_seller(load_shifts(spark, data_dir))
    return counts.orderBy("segment", "planned_seller")


def run_absences_by_segment_seller(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Count each planned seller's absences per segment and reason."""
    return absences_by_segment_seller(load_shifts(spark, data_dir, days))


def run_absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each seller's absent days into spells and count the covered days in each."""
    return absence_spells(load_shifts(spark, data_dir))


def run_absence_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare absence rates by contract and status."""
    return absence_by_contract(
        load_shifts(spark, data_dir), load_sellers(spark, data_dir)
    )
