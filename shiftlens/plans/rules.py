"""Jobs that run each cleaning and flagging rule in isolation to show its effect on the roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    instr,
    length,
    lit,
    posexplode,
)

from shiftlens.functions import dates, text
from shiftlens.operators.reshape import Rule, cast_to_text, map_columns
from shiftlens.plans.enrich import load_enriched, load_shifts
from shiftlens.plans.outlet_buckets import ShiftsByOutlet
from shiftlens.schemas import OUTLET_MEASURES, SHIFT_TEXT_COLUMNS
from shiftlens.sources.tables import read_table


def cleaning_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, blank, sentinel and valid values in each text column.

    Three more counts show how looser rules would affect valid values: `contains_nan` would be
    nulled by a substring match, `float_suffix` ends in `.0`, and `inner_point_zero` would be
    corrupted by a replacement that is not anchored to the end of the string.
    """
    cell = col("cell")
    is_valid = text.has_value(cell)
    conditions = {
        "null_cells": cell.isNull(),
        "blank_cells": text.is_blank(cell),
        "marker_cells": text.is_missing_marker(cell),
        "kept_cells": is_valid,
        "contains_nan": cell.contains("nan") & is_valid,
        "float_suffix": cell.endswith(".0"),
        "inner_point_zero": cell.contains(".0")
        & (instr(cell, ".0") < length(cell) - 1),
    }
    counts = (
        df.select(posexplode(array(*columns)).alias("column_no", "cell"))
        .groupBy("column_no")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    column_names = posexplode(lit(list(columns))).alias("column_no", "column_name")
    all_columns = df.sparkSession.range(1).select(column_names)
    return all_columns.join(counts, "column_no", "left").drop("column_no").fillna(0)


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw roster values that each cleaning rule would set to null or normalize."""
    return cleaning_audit(read_table(spark, data_dir, "shifts"), SHIFT_TEXT_COLUMNS)


def run_pattern_to_null(
    spark: SparkSession, data_dir: str, pattern: str = "nan"
) -> DataFrame:
    """Set roster text values to null if they are blank or contain a match for `pattern`."""

    def nullify_matches(cell: Column) -> Column:
        return text.pattern_to_null(cell, pattern)

    return _apply(spark, data_dir, SHIFT_TEXT_COLUMNS, nullify_matches)


def run_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set empty or whitespace-only roster text values to null."""
    return _apply(spark, data_dir, SHIFT_TEXT_COLUMNS, text.blank_to_null)


def run_sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set seller and absence codes to null if they exactly match a missing-value sentinel."""
    code_columns = ("planned_seller", "absence_code", "substitute_seller")
    return _apply(spark, data_dir, code_columns, text.marker_to_null)


def run_strip_float_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the trailing `.0` that float conversion added to seller codes."""
    return _apply(
        spark,
        data_dir,
        ("planned_seller", "substitute_seller"),
        text.strip_float_suffix,
    )


def run_cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the roster's numeric, date and planned seller columns to string, with nulls as `nan`."""
    columns = ("outlet_code", *OUTLET_MEASURES, "shift_date", "planned_seller")
    shifts = load_shifts(spark, data_dir).select("row_id", *columns)
    return cast_to_text(shifts, columns, missing=text.MISSING_TEXT)


def run_parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct date string in the roster with its row count and parsed date."""
    return (
        read_table(spark, data_dir, "shifts")
        .groupBy(col("shift_date").alias("date_text"))
        .agg(count("*").alias("shifts"))
        .withColumn("shift_date", dates.parse_date(col("date_text")))
    )


def run_weekday_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday letter for each shift."""
    return load_shifts(spark, data_dir).select("row_id", "shift_date", "weekday_letter")


def run_flag_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the shifts that fall on one of their outlet's operating days."""
    shifts = load_shifts(spark, data_dir)
    return shifts.select("row_id", "operating_days", "weekday_letter", "is_required")


def run_flag_assigned(
    spark: SparkSession, data_dir: str, buckets_dir: str | None = None
) -> DataFrame:
    """Flag the shifts whose outlet appears in the assignments.

    If `buckets_dir` is set, read the shifts bucketed by outlet from there to avoid shuffling them.
    """
    if buckets_dir:
        assignments = read_table(spark, data_dir, "assignments")
        enriched = ShiftsByOutlet(spark, buckets_dir).enriched(assignments)
    else:
        enriched = load_enriched(spark, data_dir)
    return enriched.select("row_id", "outlet_code", "is_assigned")


def _apply(
    spark: SparkSession, data_dir: str, columns: Sequence[str], rule: Rule
) -> DataFrame:
    raw_shifts = read_table(spark, data_dir, "shifts").select("row_id", *columns)
    return map_columns(raw_shifts, columns, rule)
