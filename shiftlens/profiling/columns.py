"""Per-column summaries. `frequencies` is always the result of `value_frequencies`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from shiftlens.functions.text import MISSING_TEXT
from shiftlens.operators.grouping import sum_or_zero, top_per_group
from shiftlens.operators.reshape import stack_cases
from shiftlens.profiling.frequencies import COLUMN_KEY, is_integer_column, number
from shiftlens.workspace import materialize


def non_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of each column of `df`."""
    return df.agg(
        stack_cases(
            "column_name", {name: {"non_null": count(name)} for name in columns}
        )
    )


def describe_values(frequencies: DataFrame) -> DataFrame:
    """Return each column's count, distinct count, mode and mode frequency, ignoring nulls.

    Ties for the mode resolve to the lexicographically smallest value.
    """
    is_not_null = col("value_text").isNotNull()
    mode = _most_frequent(is_not_null)
    return frequencies.groupBy(*COLUMN_KEY).agg(
        _count_rows_where(is_not_null).alias("non_null"),
        count_if(is_not_null).alias("distinct_values"),
        mode["text"].alias("top_value"),
        (-mode["rank"]).alias("top_count"),
    )


def describe_as_text(frequencies: DataFrame) -> DataFrame:
    """Like `describe_values`, but treat nulls as the string `nan`."""
    is_null = col("value_text").isNull()
    is_missing = is_null | (col("value_text") == MISSING_TEXT)
    missing_count = _count_rows_where(is_missing)
    mode = least(
        _most_frequent(~is_missing),
        when(missing_count > 0, _frequency_sort_key(missing_count, lit(MISSING_TEXT))),
    )
    return frequencies.groupBy(*COLUMN_KEY).agg(
        _count_rows_where(is_null).alias("missing"),
        F.sum("frequency").alias("row_count"),
        (count_if(~is_missing) + (missing_count > 0).cast("int")).alias(
            "distinct_values"
        ),
        mode["text"].alias("top_value"),
        (-mode["rank"]).alias("top_count"),
    )


def column_profile(frequencies: DataFrame) -> DataFrame:
    """Return each column's null and distinct counts and shares, min, max and string lengths.

    Min and max use the sort order of the column's original type, and are returned as strings.
    """
    text = col("value_text")
    null_count = _count_rows_where(text.isNull())
    non_null_count = _count_rows_where(text.isNotNull())
    integer_value = when(is_integer_column(), text.try_cast("bigint"))
    sort_key = when(text.isNotNull(), struct(integer_value, number(), text))
    length = when(col("data_type") == "string", F.length(text))
    profile = frequencies.groupBy(*COLUMN_KEY).agg(
        null_count.alias("missing"),
        try_divide(null_count, null_count + non_null_count).alias("missing_share"),
        count(text).alias("distinct_values"),
        try_divide(count(text), non_null_count).alias("distinct_share"),
        min_by(text, sort_key).alias("min_value"),
        max_by(text, sort_key).alias("max_value"),
        F.min(length).alias("min_length"),
        try_divide(F.sum(length * col("frequency")), non_null_count).alias(
            "mean_length"
        ),
        F.max(length).alias("max_length"),
    )
    return profile.drop("data_type")


def top_values(frequencies: DataFrame, limit: int = 10) -> DataFrame:
    """Return each column's most frequent values, with their `share` of its non-null values."""
    values = materialize(frequencies.filter(col("value_text").isNotNull()))
    totals = values.groupBy(*COLUMN_KEY).agg(F.sum("frequency").alias("non_null"))
    top = top_per_group(values, COLUMN_KEY, [desc("frequency"), "value_text"], limit)
    return top.join(totals, list(COLUMN_KEY)).select(
        "scope",
        "column_name",
        "position",
        "value_text",
        "frequency",
        (col("frequency") / col("non_null")).alias("share"),
    )


def alerts(
    frequencies: DataFrame,
    *,
    max_categories: int = 50,
    max_missing_share: float = 0.05,
    max_zero_share: float = 0.05,
) -> DataFrame:
    """Return one row per column and data-quality `alert`, with the `measure` that triggered it."""
    stats = frequencies.groupBy(*COLUMN_KEY).agg(
        F.sum("frequency").alias("rows"),
        count("value_text").alias("distinct"),
        _count_rows_where(col("value_text").isNull()).alias("missing"),
        _count_rows_where(number() == 0).alias("zeros"),
    )
    distinct_count = col("distinct")
    is_string = col("data_type") == "string"
    missing_share = try_divide("missing", "rows")
    zero_share = try_divide("zeros", "rows")
    rules = {
        "constant": when(distinct_count == 1, distinct_count),
        "unique": when(distinct_count == col("rows"), distinct_count),
        "high_cardinality": when(
            is_string & (distinct_count > max_categories), distinct_count
        ),
        "missing": when(missing_share > max_missing_share, missing_share),
        "zeros": when(zero_share > max_zero_share, zero_share),
    }
    alert_measures = {
        alert: {"measure": measure.cast("double")} for alert, measure in rules.items()
    }
    return (
        stats.filter(col("rows") > 0)
        .select("scope", "column_name", stack_cases("alert", alert_measures))
        .filter(col("measure").isNotNull())
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("frequency")))


def _frequency_sort_key(frequency: Column, text: Column) -> Column:
    """Return a struct that sorts by descending frequency, then by ascending text."""
    return struct((-frequency).alias("rank"), text.alias("text"))


def _most_frequent(condition: Column) -> Column:
    return F.min(
        when(condition, _frequency_sort_key(col("frequency"), col("value_text")))
    )
