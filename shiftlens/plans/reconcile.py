"""Reconciliation checks across rosters, assignments and seller lists.

Null outlet codes are handled in two ways. The `is_assigned` flag never matches them, since no seller
can be assigned to an unknown outlet. Key comparisons between tables are null-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from shiftlens.functions.staffing import is_absent, is_assigned
from shiftlens.functions.text import MISSING_TEXT
from shiftlens.operators.grouping import count_keys_by_table, group_sizes
from shiftlens.operators.joins import KeySet, orphan_keys
from shiftlens.operators.reshape import stack_cases
from shiftlens.plans.enrich import (
    flag_assigned,
    load_assignments,
    load_enriched,
    load_sellers,
    load_shifts,
)
from shiftlens.plans.outlet_buckets import ShiftsByOutlet
from shiftlens.schemas import SHIFT_DETAIL_COLUMNS
from shiftlens.sources.tables import publish, read_table
from shiftlens.workspace import materialize, resolve_output_folder

_OUTLET_KEY = ["outlet_code"]


def absences_at_unassigned(shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return shifts that violate the rule that unassigned outlets must have no absences."""
    absences = flag_assigned(shifts.filter(is_absent()), assignments)
    return absences.filter(~is_assigned()).select(*SHIFT_DETAIL_COLUMNS)


def reconcile_outlets(
    shifts: DataFrame, assignments: DataFrame, output_dir: str
) -> DataFrame:
    """Summarize the outlet codes of both tables, overall and by match status.

    Publishes `unassigned_outlets`, `unrostered_outlets` and `absences_at_unassigned`.
    """
    tables = {"shift_rows": shifts, "assignment_rows": assignments}
    outlets = materialize(count_keys_by_table(tables, _OUTLET_KEY))
    shift_count, assignment_count = map(col, tables)
    publish(
        outlets.filter(assignment_count == 0).drop(assignment_count),
        output_dir,
        "unassigned_outlets",
    )
    publish(
        outlets.filter(shift_count == 0).drop(shift_count),
        output_dir,
        "unrostered_outlets",
    )
    publish(
        absences_at_unassigned(shifts, assignments),
        output_dir,
        "absences_at_unassigned",
    )

    counts_by_scope = {
        "shifts": when(shift_count > 0, shift_count),
        "shifts_matched": when((shift_count > 0) & (assignment_count > 0), shift_count),
        "shifts_unmatched": when(assignment_count == 0, shift_count),
        "assignments": when(assignment_count > 0, assignment_count),
        "assignments_unmatched": when(shift_count == 0, assignment_count),
    }
    summaries = {
        scope: _outlet_summary(row_count)
        for scope, row_count in counts_by_scope.items()
    }
    return outlets.agg(stack_cases("scope", summaries))


def assigned_in_same_file(shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Flag, per workbook and outlet, whether the outlet is assigned in any workbook and in that one."""
    keys = ["source_file", "outlet_code"]
    counts = group_sizes(shifts, keys, "shift_rows", drop_null_keys=False)
    flagged = KeySet(assignments, _OUTLET_KEY).mark(
        counts, "assigned_ever", spread_by=["source_file"]
    )
    file_assignments = (
        assignments.select(*keys).distinct().withColumn("assigned_in_file", lit(1))
    )
    return flagged.join(file_assignments, keys, "left").fillna(0, "assigned_in_file")


def planned_not_assigned(shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return outlet-seller pairs planned in a workbook that has no matching assignment."""
    pair_keys = ["outlet_code", "planned_seller"]
    tables = {
        "planned": shifts.dropna(subset=pair_keys),
        "assigned": assignments.withColumnRenamed("seller_code", "planned_seller"),
    }
    has_assignment = col("assigned") > 0
    return (
        count_keys_by_table(tables, ["source_file", *pair_keys])
        .groupBy(*pair_keys)
        .agg(
            F.sum("planned").alias("planned_shifts"),
            F.sum(when(~has_assignment, col("planned"))).alias("unbacked_shifts"),
            bool_or(has_assignment).alias("paired_ever"),
        )
        .filter(col("unbacked_shifts") > 0)
    )


def unknown_sellers(
    shifts: DataFrame, assignments: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return referenced seller codes missing from the seller lists, with row counts per role."""
    tables = {
        "planned_rows": shifts.select(col("planned_seller").alias("seller_code")),
        "substitute_rows": shifts.select(col("substitute_seller").alias("seller_code")),
        "assignment_rows": assignments,
        "listed_rows": sellers,
    }
    is_unknown = col("seller_code").isNotNull() & (col("listed_rows") == 0)
    return (
        count_keys_by_table(tables, ["seller_code"])
        .filter(is_unknown)
        .drop("listed_rows")
    )


def assigned_flag_summary(enriched: DataFrame) -> DataFrame:
    """Compute value counts, including nulls, and summary statistics for `is_assigned`."""
    flag = col("is_assigned").cast("double")
    ones = count_if(flag == 1)
    zeros = count_if(flag == 0)

    def quantile(fraction: float) -> Column:
        # In sorted order, the flag changes from 0 to 1 between indices `zeros - 1` and `zeros`.
        offset = fraction * (ones + zeros - 1) - (zeros - 1)
        return when(ones + zeros > 0, least(greatest(offset, lit(0.0)), lit(1.0)))

    return enriched.agg(
        count("*").alias("row_count"),
        ones.alias("assigned"),
        zeros.alias("unassigned"),
        count_if(flag.isNull()).alias("null_flags"),
        avg(flag).alias("mean"),
        stddev_samp(flag).alias("stddev"),
        F.min(flag).alias("min_value"),
        *(quantile(percent / 100).alias(f"p{percent}") for percent in (25, 50, 75)),
        F.max(flag).alias("max_value"),
    )


def run_reconcile_outlets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the join between rosters and assignments, and publish each side's orphan keys."""
    folder = resolve_output_folder(spark, output_dir, "reconcile_outlets")
    return reconcile_outlets(*_load_shifts_and_assignments(spark, data_dir), folder)


def run_filter_absence_at_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the absences recorded at unassigned outlets."""
    return absences_at_unassigned(*_load_shifts_and_assignments(spark, data_dir))


def run_semi_join_assigned(
    spark: SparkSession, data_dir: str, buckets_dir: str | None = None
) -> DataFrame:
    """Return the raw shifts whose outlet appears in the assignments.

    If `buckets_dir` is set, read the shifts bucketed by outlet from there to avoid shuffling them.
    """
    assignments = load_assignments(spark, data_dir)
    if buckets_dir:
        bucketed_shifts = ShiftsByOutlet(spark, buckets_dir)
        return bucketed_shifts.at_assigned_outlets(assignments).select(
            *SHIFT_DETAIL_COLUMNS
        )
    raw_shifts = read_table(spark, data_dir, "shifts").select(*SHIFT_DETAIL_COLUMNS)
    return KeySet(assignments, _OUTLET_KEY).matching(raw_shifts, spread_by=["row_id"])


def run_anti_join_unassigned_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rostered outlets that have no assignment."""
    shifts, assignments = _load_shifts_and_assignments(spark, data_dir)
    return orphan_keys(shifts, assignments, _OUTLET_KEY, "shift_rows")


def run_anti_join_unrostered_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assigned outlets that are missing from the rosters."""
    shifts, assignments = _load_shifts_and_assignments(spark, data_dir)
    return orphan_keys(assignments, shifts, _OUTLET_KEY, "assignment_rows")


def run_assigned_in_same_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the all-time assignment flag with the assignments in each weekly workbook."""
    return assigned_in_same_file(*_load_shifts_and_assignments(spark, data_dir))


def run_planned_not_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers planned at an outlet but not assigned to it in the same workbook."""
    return planned_not_assigned(*_load_shifts_and_assignments(spark, data_dir))


def run_unknown_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller codes used in rosters or assignments but missing from the seller lists."""
    return unknown_sellers(
        *_load_shifts_and_assignments(spark, data_dir), load_sellers(spark, data_dir)
    )


def run_assigned_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report value counts and summary statistics for `is_assigned`, which should never be null."""
    return assigned_flag_summary(load_enriched(spark, data_dir))


def run_filter_null_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched shifts and the nulls in each flag; both null counts should be zero."""
    return load_enriched(spark, data_dir).agg(
        count("*").alias("row_count"),
        count_if(col("is_required").isNull()).alias("null_required"),
        count_if(col("is_assigned").isNull()).alias("null_assigned"),
    )


def _load_shifts_and_assignments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_shifts(spark, data_dir), load_assignments(spark, data_dir)


def _outlet_summary(row_count: Column) -> dict[str, Column]:
    """Build aggregates over one row per outlet; `row_count` is null for out-of-scope outlets."""
    code = coalesce(col("outlet_code").cast("string"), lit(MISSING_TEXT))
    return {
        "row_count": zeroifnull(F.sum(row_count)),
        "distinct_outlets": count(row_count),
        "top_outlet": min_by(
            code, when(row_count.isNotNull(), struct(-row_count, code))
        ),
        "top_count": F.max(row_count),
    }
