"""Filter and projection queries on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftlens.functions.dates import Period
from shiftlens.functions.staffing import is_required, is_unplanned
from shiftlens.operators.reshape import select_by_position
from shiftlens.plans.enrich import load_enriched, load_shifts
from shiftlens.plans.history import ShiftHistory
from shiftlens.schemas import SELLER_COLUMNS, SHIFT_DETAIL_COLUMNS
from shiftlens.sources.tables import read_table


def unplanned_shifts(shifts: DataFrame) -> DataFrame:
    """Return the required shifts that have no planned seller."""
    return shifts.filter(is_unplanned() & is_required())


def run_filter_by_outlet(
    spark: SparkSession,
    data_dir: str,
    outlet_code: int = 2768,
    days: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Look up all shifts for one outlet.

    `days` restricts the result to a period. If `history_dir` is set, read its indexed history.
    """
    if history_dir:
        shifts = ShiftHistory(spark, history_dir).find(Period.parse(days), outlet_code)
    else:
        shifts = load_shifts(spark, data_dir, days).filter(
            col("outlet_code") == outlet_code
        )
    return shifts.select(*SHIFT_DETAIL_COLUMNS)


def run_filter_by_date(
    spark: SparkSession,
    data_dir: str,
    day: str = "2022-01-03",
    history_dir: str | None = None,
) -> DataFrame:
    """Look up the full roster for one day.

    `day` may also be a date range. If `history_dir` is set, read its indexed history.
    """
    if history_dir:
        return (
            ShiftHistory(spark, history_dir)
            .find(Period.parse(day))
            .select(*SHIFT_DETAIL_COLUMNS)
        )
    return load_shifts(spark, data_dir, day).select(*SHIFT_DETAIL_COLUMNS)


def run_filter_required(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """List the shifts that require a seller."""
    return (
        load_shifts(spark, data_dir, days)
        .filter(is_required())
        .select(*SHIFT_DETAIL_COLUMNS)
    )


def run_filter_by_assigned_flag(
    spark: SparkSession, data_dir: str, is_assigned: int = 0
) -> DataFrame:
    """List the shifts at unassigned outlets, or at assigned outlets if `is_assigned` is 1."""
    enriched = load_enriched(spark, data_dir)
    return enriched.filter(col("is_assigned") == is_assigned).select(
        *SHIFT_DETAIL_COLUMNS
    )


def run_filter_unplanned(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """List the required shifts that have no planned seller."""
    return unplanned_shifts(load_shifts(spark, data_dir, days)).select(
        "row_id",
        "source_file",
        "outlet_code",
        "outlet_name",
        "operating_days",
        "shift",
        "shift_date",
        "start_time",
        "end_time",
        "absence_code",
        "substitute_seller",
        "segment",
    )


def run_project_by_position(
    spark: SparkSession, data_dir: str, start: int = 0, stop: int = 4
) -> DataFrame:
    """Select a range of columns from the sellers table by position."""
    sellers = read_table(spark, data_dir, "sellers").select(*SELLER_COLUMNS)
    return select_by_position(sellers, start, stop)


def run_distinct_values(
    spark: SparkSession,
    data_dir: str,
    table: str = "assignments",
    column: str = "outlet_code",
) -> DataFrame:
    """List the distinct values of a stored column, including null."""
    return read_table(spark, data_dir, table).select(column).distinct()
