"""Coverage reports: required shifts with no planned seller, by segment and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from shiftlens.functions.dates import week_start
from shiftlens.functions.staffing import (
    is_absent,
    is_required,
    is_unplanned,
    is_unstaffed,
)
from shiftlens.operators.grouping import (
    column_totals,
    group_sizes,
    sum_or_zero,
    with_total,
)
from shiftlens.plans.enrich import load_shifts
from shiftlens.sources.tables import publish
from shiftlens.workspace import materialize, resolve_output_folder

CUBE_DIMENSIONS = ("agency", "segment", "weekday_letter", "shift")

# Coverage report column headings for the Spanish-speaking agencies.
SPANISH_HEADINGS = {
    "segment": "segmento",
    "unplanned": "sin_asignar",
    "unplanned_ratio": "fraccion_sin_asignar",
    "planned": "asignados",
}


def coverage_by_segment(
    shifts: DataFrame, *, include_covered: bool = False
) -> DataFrame:
    """Count `unplanned`, `total` and `planned` required shifts per segment, with `unplanned_ratio`.

    `total` excludes rows with a null outlet code but `unplanned` does not, so `planned` can be
    negative when codes are missing. Fully planned segments are omitted unless `include_covered`.
    """
    report = (
        _required_with_segment(shifts)
        .groupBy("segment")
        .agg(
            count_if(is_unplanned()).alias("unplanned"),
            count("outlet_code").alias("total"),
        )
        .withColumn("unplanned_ratio", try_divide("unplanned", "total"))
        .withColumn("planned", col("total") - col("unplanned"))
    )
    return report if include_covered else report.filter(col("unplanned") > 0)


def coverage_totals(shifts: DataFrame) -> DataFrame:
    """Total the coverage report and reconcile it with all shifts that have a segment.

    `total`, `not_required`, `fully_planned` and `without_outlet` sum to `with_segment`.
    """
    segment_counts = (
        shifts.filter(col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            count("*").alias("rows"),
            count_if(is_required()).alias("required"),
            count_if(is_required() & is_unplanned()).alias("gaps"),
            count_if(is_required() & col("outlet_code").isNotNull()).alias("coded"),
        )
    )
    row_count, required, unplanned, with_outlet = map(
        col, ("rows", "required", "gaps", "coded")
    )
    return segment_counts.agg(
        sum_or_zero(unplanned).alias("unplanned"),
        sum_or_zero(when(unplanned > 0, with_outlet)).alias("total"),
        sum_or_zero(when(unplanned > 0, with_outlet - unplanned)).alias("planned"),
        sum_or_zero(row_count).alias("with_segment"),
        sum_or_zero(row_count - required).alias("not_required"),
        sum_or_zero(when(unplanned == 0, required)).alias("fully_planned"),
        sum_or_zero(when(unplanned > 0, required - with_outlet)).alias(
            "without_outlet"
        ),
    )


def coverage_weekly_trend(shifts: DataFrame) -> DataFrame:
    """Compute each segment's weekly, previous-week and rolling four-week unplanned ratios."""
    # Each window partition has one row per week, so the date range bounds its size.
    segment_window = Window.partitionBy("segment").orderBy(unix_date("week_start"))

    def compute_ratio(start_week_offset: int, end_week_offset: int) -> Column:
        frame = segment_window.rangeBetween(7 * start_week_offset, 7 * end_week_offset)
        return F.sum("unplanned").over(frame) / F.sum("required_shifts").over(frame)

    return (
        shifts.filter(is_required())
        .groupBy("segment", week_start(col("shift_date")).alias("week_start"))
        .agg(*_coverage_aggregates())
        .withColumns(
            {
                "unplanned_ratio": col("unplanned") / col("required_shifts"),
                "previous_ratio": compute_ratio(-1, -1),
                "four_week_ratio": compute_ratio(-3, 0),
            }
        )
    )


def coverage_cube(shifts: DataFrame) -> DataFrame:
    """Compute staffing counts of required shifts for every subset of `CUBE_DIMENSIONS`.

    `level` is the grouping ID: one bit per rolled-up dimension, from 8 for agency to 1 for shift.
    The 16 grouping sets are built from pre-aggregated counts to avoid expanding each shift row.
    """
    base_counts = (
        shifts.filter(is_required())
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *_coverage_aggregates(),
            count_if(is_absent()).alias("absent"),
            count_if(is_unstaffed()).alias("unstaffed"),
        )
    )
    measure_cols = base_counts.columns[len(CUBE_DIMENSIONS) :]
    return (
        base_counts.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("level"),
            *(F.sum(c).alias(c) for c in measure_cols),
        )
        .select("level", *base_counts.columns)
    )


def segment_priority_test(shifts: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of whether the unplanned ratio differs between segments.

    `z_score` is the standardized difference between a segment's unplanned count and the count
    expected from the overall ratio.
    """
    counts = materialize(
        _required_with_segment(shifts).groupBy("segment").agg(*_coverage_aggregates())
    )
    overall_ratio = counts.agg(
        try_divide(F.sum("unplanned"), F.sum("required_shifts"))
    ).scalar()
    expected = col("expected")
    scored_df = counts.withColumn(
        "expected", overall_ratio * col("required_shifts")
    ).withColumn(
        "z_score",
        try_divide(col("unplanned") - expected, sqrt(expected * (1 - overall_ratio))),
    )
    return scored_df.withColumns(
        {
            "chi_square": scored_df.agg(F.sum(F.pow("z_score", 2))).scalar(),
            "degrees": counts.agg(count("*") - 1).scalar().cast("int"),
        }
    )


def unplanned_by_segment(shifts: DataFrame) -> DataFrame:
    """Count the required shifts with no planned seller per segment."""
    return group_sizes(
        shifts.filter(is_unplanned() & is_required()), ["segment"], "unplanned"
    )


def required_by_segment(shifts: DataFrame) -> DataFrame:
    """Count the required shifts that have an outlet code per segment."""
    by_segment = _required_with_segment(shifts).groupBy("segment")
    return by_segment.agg(count("outlet_code").alias("total"))


def run_coverage_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main coverage report: required shifts with no planned seller, per segment."""
    return coverage_by_segment(load_shifts(spark, data_dir))


def run_coverage_of_period(
    spark: SparkSession, data_dir: str, days: str = "2022-03-01..2022-03-31"
) -> DataFrame:
    """Build the coverage report for a date range, without scanning the weeks outside it."""
    return coverage_by_segment(load_shifts(spark, data_dir, days))


def run_coverage_totals(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Total the coverage report and reconcile it with the shifts that have a segment."""
    return coverage_totals(load_shifts(spark, data_dir, days))


def run_coverage_weekly_trend(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Report the weekly trend in each segment's unplanned ratio."""
    return coverage_weekly_trend(load_shifts(spark, data_dir, days))


def run_coverage_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish staffing counts over every combination of agency, segment, weekday and shift."""
    folder = resolve_output_folder(spark, output_dir, "coverage_cube")
    return publish(coverage_cube(load_shifts(spark, data_dir)), folder, "coverage_cube")


def run_segment_priority_test(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Test whether the unplanned ratio depends on the outlet's priority segment."""
    return segment_priority_test(load_shifts(spark, data_dir, days))


def run_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all shifts per segment, with the overall total."""
    counts = group_sizes(load_shifts(spark, data_dir), ["segment"], "shifts")
    return with_total(counts, "shifts", "all_segments")


def run_unplanned_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the required shifts with no planned seller per segment."""
    return unplanned_by_segment(load_shifts(spark, data_dir))


def run_required_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the required shifts that have an outlet code per segment."""
    return required_by_segment(load_shifts(spark, data_dir))


def run_join_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the separate unplanned and total counts to cross-check the coverage report."""
    shifts = load_shifts(spark, data_dir)
    return unplanned_by_segment(shifts).join(required_by_segment(shifts), "segment")


def run_column_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unplanned ratio per segment, including fully planned segments."""
    return coverage_by_segment(load_shifts(spark, data_dir), include_covered=True).drop(
        "planned"
    )


def run_column_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned required shifts per segment, including fully planned segments."""
    report = coverage_by_segment(load_shifts(spark, data_dir), include_covered=True)
    return report.drop("unplanned_ratio")


def run_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the count columns of the coverage report."""
    report = coverage_by_segment(load_shifts(spark, data_dir))
    return column_totals(report, ("unplanned", "total", "planned"))


def run_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage report with Spanish column names."""
    return coverage_by_segment(load_shifts(spark, data_dir)).withColumnsRenamed(
        SPANISH_HEADINGS
    )


def _required_with_segment(shifts: DataFrame) -> DataFrame:
    return shifts.filter(is_required() & col("segment").isNotNull())


def _coverage_aggregates() -> list[Column]:
    return [
        count("*").alias("required_shifts"),
        count_if(is_unplanned()).alias("unplanned"),
    ]
