"""Clean the long-format roster and flag required and assigned shifts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from shiftlens.functions import dates, staffing, text
from shiftlens.operators.joins import KeySet
from shiftlens.operators.reshape import rewrite_columns
from shiftlens.schemas import ASSIGNMENT_COLUMNS, SELLER_COLUMNS, SHIFT_COLUMNS, Columns
from shiftlens.sources.tables import read_shifts, read_table

_SELLER_CODES = ("planned_seller", "substitute_seller", "seller_code")
_TEXT_RULE_BY_TYPE = {"string": text.missing_to_null, **text.NUMBER_PARSERS}


class EnrichmentError(RuntimeError):
    """Raised when enrichment drops or duplicates rows, or leaves a flag null."""


def clean(raw: DataFrame, columns: Columns) -> DataFrame:
    """Clean the `columns` present in `raw`, whether they are still strings or already typed.

    Blank strings, missing-value markers, NaN and infinities become null. A trailing `.0` is
    stripped from seller codes, and numbers are parsed (null if invalid). Other text is unchanged.
    """
    rules = {}
    for name, dtype in raw.dtypes:
        if name not in columns:
            continue
        if name in _SELLER_CODES:
            rules[name] = text.clean_code
        elif dtype == "string":
            rules[name] = _TEXT_RULE_BY_TYPE[columns[name]]
        elif dtype == "double":
            rules[name] = text.finite_or_null
    return rewrite_columns(raw, rules)


def clean_shifts(raw: DataFrame) -> DataFrame:
    """Clean raw shifts and parse `shift_date` as a date (null if invalid)."""
    return clean(
        raw.withColumn("shift_date", dates.parse_date(col("shift_date"))), SHIFT_COLUMNS
    )


def prepare_shifts(raw: DataFrame) -> DataFrame:
    """Clean raw shifts and add `weekday_letter` and `is_required`.

    A shift is required if its outlet is open on that weekday, regardless of the time of day.
    """
    is_open = staffing.is_open_on(col("operating_days"), col("weekday_letter"))
    return (
        clean_shifts(raw)
        .withColumn("weekday_letter", dates.weekday_letter(col("shift_date")))
        .withColumn("is_required", staffing.flag(is_open))
    )


def flag_assigned(
    shifts: DataFrame,
    assignments: DataFrame,
    on: Sequence[str] = ("outlet_code",),
    *,
    row_key: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Add `is_assigned`: 1 if the outlet is assigned in any week, else 0.

    Put `source_file` first in `on` to match only within the shift's own workbook. `row_key` lists
    the columns that identify a row within an outlet, used to spread skewed outlets across tasks.
    """
    return KeySet(assignments, on).mark(shifts, "is_assigned", spread_by=row_key)


def enrich_shifts(
    raw: DataFrame, assignments: DataFrame, *, row_key: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Clean shifts and add `weekday_letter`, `is_required` and `is_assigned`, keeping all rows."""
    return flag_assigned(
        prepare_shifts(raw), clean(assignments, ASSIGNMENT_COLUMNS), row_key=row_key
    )


def check_enrichment(raw: DataFrame, enriched: DataFrame) -> None:
    """Raise `EnrichmentError` if the row counts differ or `enriched` has a null flag."""
    has_null_flag = col("is_required").isNull() | col("is_assigned").isNull()
    row_count, null_count = enriched.agg(count("*"), count_if(has_null_flag)).first()
    expected = raw.count()
    if row_count != expected or null_count:
        raise EnrichmentError(
            f"{expected} shifts became {row_count}, {null_count} with a null flag"
        )


def load_shifts(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Load and clean the stored shifts, adding `weekday_letter` and `is_required`.

    `days` is a date or a range such as `2022-03-01..2022-03-31`. Other week partitions are pruned.
    """
    return prepare_shifts(read_shifts(spark, data_dir, dates.Period.parse(days)))


def load_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the stored assignments."""
    return clean(read_table(spark, data_dir, "assignments"), ASSIGNMENT_COLUMNS)


def load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the stored seller lists."""
    return clean(read_table(spark, data_dir, "sellers"), SELLER_COLUMNS)


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the stored shifts, adding the `is_required` and `is_assigned` flags."""
    raw = read_table(spark, data_dir, "shifts").drop("received_at")
    return enrich_shifts(
        raw, read_table(spark, data_dir, "assignments").select("outlet_code")
    )


def run_enrich_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and flag all shifts, validating that the row count is unchanged and no flag is null."""
    enriched = load_enriched(spark, data_dir)
    check_enrichment(read_table(spark, data_dir, "shifts"), enriched)
    return enriched
