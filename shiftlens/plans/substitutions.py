"""Seller substitution analysis and candidate matching for unstaffed shifts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    explode,
    unix_date,
)

from shiftlens.functions.staffing import (
    has_substitute,
    is_absent,
    is_required,
    is_unstaffed,
)
from shiftlens.operators.graphs import connected_components, maximal_matching, page_rank
from shiftlens.operators.grouping import first_rows, group_sizes
from shiftlens.operators.joins import KeySet, lookup
from shiftlens.plans.enrich import load_shifts
from shiftlens.workspace import materialize

SUBSTITUTION = ("planned_seller", "substitute_seller", "absence_code")
OUTLET_SUBSTITUTION = (
    "outlet_code",
    "planned_seller",
    "shift",
    "substitute_seller",
    "absence_code",
)


def substitution_counts(
    shifts: DataFrame, keys: Sequence[str] = SUBSTITUTION
) -> DataFrame:
    """Count substitutions on required shifts, by default per seller pair and absence code."""
    return group_sizes(shifts.filter(has_substitute() & is_required()), keys, "shifts")


def substitution_counts_by_outlet(shifts: DataFrame) -> DataFrame:
    """Count total and required-shift substitutions per outlet, shift, seller pair and absence code."""
    return (
        shifts.filter(has_substitute())
        .dropna(subset=OUTLET_SUBSTITUTION)
        .groupBy(*OUTLET_SUBSTITUTION)
        .agg(
            count("*").alias("shifts"), count_if(is_required()).alias("required_shifts")
        )
    )


def substitution_groups(shifts: DataFrame) -> DataFrame:
    """Find the substitution graph's connected components, labelled by their smallest seller code."""
    return connected_components(_substitution_edges(shifts)).select(
        col("node").alias("seller_code"),
        col("component").alias("group_code"),
        col("size").alias("group_size"),
    )


def substitute_rank(shifts: DataFrame) -> DataFrame:
    """Score sellers by PageRank over covered absences; covering for other substitutes ranks higher."""
    edges = group_sizes(
        _substitution_edges(shifts.filter(is_absent())), ["src", "dst"], "weight"
    )
    return page_rank(edges).select(
        col("node").alias("seller_code"),
        col("incoming").alias("covered_shifts"),
        "score",
    )


def fill_open_shifts(shifts: DataFrame) -> DataFrame:
    """Propose a seller for each required shift with no staffed row, without double-booking.

    `candidates` counts sellers who have substituted at the outlet and are not booked for that date
    and shift. `seller_code` is null only if every candidate is proposed for another outlet.
    """
    shift_key = ["outlet_code", "shift_date", "shift"]
    booking_key = ["seller_code", "shift_date", "shift"]
    open_shifts = materialize(
        shifts.filter(is_required())
        .dropna(subset=["outlet_code", "shift"])
        .groupBy(*shift_key)
        .agg(bool_and(is_unstaffed()).alias("is_open"))
        .filter("is_open")
        .drop("is_open")
    )
    candidates = materialize(_find_candidates(shifts, open_shifts))
    return (
        open_shifts.join(
            group_sizes(candidates, shift_key, "candidates"), shift_key, "left"
        )
        .join(maximal_matching(candidates, shift_key, booking_key), shift_key, "left")
        .fillna(0, "candidates")
    )


def run_substitution_counts(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Count substitutions on required shifts per seller pair and absence code."""
    return substitution_counts(load_shifts(spark, data_dir, days))


def run_substitution_counts_by_outlet(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Count substitutions per outlet and shift, over all shifts and over required ones."""
    return substitution_counts_by_outlet(load_shifts(spark, data_dir, days))


def run_first_n_groups(
    spark: SparkSession,
    data_dir: str,
    limit: int = 20,
    keys: Sequence[str] = SUBSTITUTION,
) -> DataFrame:
    """Return the first `limit` substitution counts, ordered by `keys` rather than by count."""
    return first_rows(
        substitution_counts(load_shifts(spark, data_dir), keys), keys, limit
    )


def run_substitution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of sellers connected, directly or transitively, by substitutions."""
    return substitution_groups(load_shifts(spark, data_dir))


def run_substitute_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by their PageRank in the substitution graph."""
    return substitute_rank(load_shifts(spark, data_dir))


def run_fill_open_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unstaffed shift, propose an available seller who has substituted at the outlet."""
    return fill_open_shifts(load_shifts(spark, data_dir))


def _find_candidates(shifts: DataFrame, open_shifts: DataFrame) -> DataFrame:
    """Return one row per open shift and available seller who has substituted at its outlet."""
    substitutes = shifts.select(
        "outlet_code", col("substitute_seller").alias("seller_code")
    )
    outlet_sellers = materialize(substitutes.dropna().distinct())
    # An outlet has at most one open shift per date and shift, so the date range bounds the fan-out.
    candidates = lookup(
        outlet_sellers, open_shifts, ["outlet_code"], "inner", spread_by=["seller_code"]
    )

    day = unix_date("shift_date").alias("day")
    booked_seller = explode(array("planned_seller", "substitute_seller")).alias(
        "seller_code"
    )
    bookings = shifts.select(booked_seller, "shift", day).filter(
        col("seller_code").isNotNull()
    )
    booked_keys = KeySet(bookings, bookings.columns)
    flagged = booked_keys.mark(
        candidates.select("*", day), "is_busy", spread_by=["outlet_code"]
    )
    return flagged.filter(col("is_busy") == 0).select(*candidates.columns)


def _substitution_edges(shifts: DataFrame) -> DataFrame:
    """Return one edge per row from the planned seller to the substitute, excluding self-loops."""
    planned = col("planned_seller")
    substitute = col("substitute_seller")
    return shifts.filter(substitute != planned).select(
        planned.alias("src"), substitute.alias("dst")
    )
