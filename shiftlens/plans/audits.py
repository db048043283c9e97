"""Data quality checks on agency workbooks: shape, duplicates, corrections and missing values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnull,
    least,
    lit,
    struct,
    when,
)

from shiftlens.layout import DEFAULT_LAYOUT
from shiftlens.operators.grouping import (
    bit_set,
    count_keys_by_table,
    keep_latest,
    table_shape,
)
from shiftlens.operators.ordering import percentile, running_totals
from shiftlens.operators.reshape import stack_cases
from shiftlens.plans.enrich import load_shifts
from shiftlens.schemas import SHIFT_FIELDS, SHIFT_KEY
from shiftlens.sources.tables import read_table
from shiftlens.workspace import materialize

STAGED_TABLES = ("shifts", "assignments", "sellers")
KEY_COLUMNS = (
    "outlet_code",
    "operating_days",
    "shift_date",
    "planned_seller",
    "segment",
)


def check_staged_files(
    shifts: DataFrame,
    assignments: DataFrame,
    sellers: DataFrame,
    blocks: int = DEFAULT_LAYOUT.roster.blocks,
) -> DataFrame:
    """Count each workbook's rows per table and its roster lines with missing or duplicate slots."""
    valid_slot = when(col("slot").between(0, blocks - 1), col("slot"))
    is_complete_line = (col("rows") == blocks) & col("slots").eqNullSafe(2**blocks - 1)
    line_counts = (
        shifts.groupBy("source_file", "source_row")
        .agg(count("*").alias("rows"), bit_set(valid_slot).alias("slots"))
        .groupBy("source_file")
        .agg(
            F.sum("rows").alias("shift_rows"),
            count("*").alias("roster_lines"),
            count_if(~is_complete_line).alias("broken_lines"),
        )
    )
    outlet_counts = shifts.groupBy("source_file").agg(
        count_distinct("outlet_code").alias("outlets")
    )
    lookup_tables = {"assignment_rows": assignments, "seller_rows": sellers}
    row_count_cols = ["shift_rows", *lookup_tables]
    return (
        line_counts.join(outlet_counts, "source_file")
        .join(
            count_keys_by_table(lookup_tables, ["source_file"]), "source_file", "full"
        )
        .fillna(0)
        .select(
            "source_file", *row_count_cols, "roster_lines", "outlets", "broken_lines"
        )
        .withColumn(
            "is_complete", (least(*row_count_cols) > 0) & (col("broken_lines") == 0)
        )
    )


def duplicate_keys(shifts: DataFrame) -> DataFrame:
    """Find duplicate (outlet, shift, date) keys, treating nulls as equal."""
    return (
        shifts.groupBy(*SHIFT_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter(col("copies") > 1)
    )


def resend_changes(shifts: DataFrame) -> DataFrame:
    """Return one row per field that differs between a shift's earliest and latest versions.

    Each workbook is deduplicated to the last row per shift, so a line pasted twice is not a change.
    """
    latest_per_file = keep_latest(
        shifts.dropna(subset=SHIFT_KEY), [*SHIFT_KEY, "source_file"], ["row_id"]
    )
    version = struct("received_at", "row_id", "source_file", *SHIFT_FIELDS)
    fields = {
        name: {"old_value": col(f"old.{name}"), "new_value": col(f"new.{name}")}
        for name in SHIFT_FIELDS
    }
    return (
        latest_per_file.groupBy(*SHIFT_KEY)
        .agg(F.min(version).alias("old"), F.max(version).alias("new"))
        .filter(col("old.row_id") != col("new.row_id"))
        .select(
            *SHIFT_KEY,
            stack_cases("field_name", fields),
            col("old.source_file").alias("old_file"),
            col("new.source_file").alias("new_file"),
        )
        .filter(~equal_null("old_value", "new_value"))
    )


def file_quality_outliers(
    shifts: DataFrame, columns: Sequence[str] = KEY_COLUMNS, margin: float = 0.3
) -> DataFrame:
    """Compute null rates per workbook and column, flagging those over `margin` above the median."""
    null_rate_exprs = {
        name: {"missing_share": avg(isnull(name).cast("int"))} for name in columns
    }
    null_rates = materialize(
        shifts.groupBy("source_file").agg(stack_cases("column_name", null_rate_exprs))
    )
    counts = null_rates.groupBy("column_name", "missing_share").agg(
        count("*").alias("files")
    )
    medians = (
        running_totals(counts, ["column_name"], ["missing_share"], ["files"])
        .groupBy("column_name")
        .agg(percentile("missing_share", "files", 0.5).alias("median_share"))
    )
    # Safe to broadcast: there is one median per column, regardless of the number of files.
    return null_rates.join(broadcast(medians), "column_name").select(
        *null_rates.columns,
        "median_share",
        (col("missing_share") - col("median_share") > margin).alias("is_outlier"),
    )


def run_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the three staged tables."""
    shapes = (
        table_shape(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in STAGED_TABLES
    )
    return reduce(DataFrame.union, shapes)


def run_check_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every workbook is present in all three tables, with 13 shifts per roster line."""
    return check_staged_files(
        *(read_table(spark, data_dir, name) for name in STAGED_TABLES)
    )


def run_duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (outlet, shift, date) keys in the roster."""
    return duplicate_keys(load_shifts(spark, data_dir))


def run_resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field-level changes to shifts from resent workbooks."""
    return resend_changes(load_shifts(spark, data_dir))


def run_file_quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag workbooks with an unusually high null rate in a key column."""
    return file_quality_outliers(load_shifts(spark, data_dir))
