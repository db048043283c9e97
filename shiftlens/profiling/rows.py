"""Row-level profiling: row counts, duplicates and null patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    try_divide,
    when,
    xxhash64,
)

from shiftlens.operators.grouping import first_rows, sum_or_zero, with_total
from shiftlens.operators.reshape import stack_cases
from shiftlens.profiling.frequencies import Scopes, all_rows

_FINGERPRINT_COLUMNS = ["_first_half", "_second_half"]


def fingerprint_columns(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that fingerprint a row, to avoid shuffling its full values.

    Spark hashes field by field, which preserves field boundaries, but it skips nulls, so each
    field's null flag is hashed as well.
    """
    null_flags = [isnull(name) for name in columns]
    return [
        xxhash64(lit(hash_col), *null_flags, *columns).alias(hash_col)
        for hash_col in _FINGERPRINT_COLUMNS
    ]


def overview(
    df: DataFrame, columns: Sequence[str], scopes: Scopes | None = None
) -> DataFrame:
    """Count rows, null cells and duplicate rows per scope, considering only `columns`."""
    scopes = scopes or all_rows()
    count_cols = {scope: f"_copies_{i}" for i, scope in enumerate(scopes)}
    null_count = sum(isnull(name).cast("int") for name in columns).alias("_gaps")
    scope_flags = (
        predicate.alias(count_cols[scope]) for scope, predicate in scopes.items()
    )
    distinct_rows = (
        df.select(*fingerprint_columns(columns), null_count, *scope_flags)
        .groupBy(*_FINGERPRINT_COLUMNS, "_gaps")
        .agg(*(count_if(name).alias(name) for name in count_cols.values()))
    )

    def build_metrics(count: Column) -> dict[str, Column]:
        row_count = sum_or_zero(count)
        missing_cells = sum_or_zero(count * col("_gaps"))
        duplicate_count = row_count - count_if(count > 0)
        return {
            "row_count": row_count,
            "column_count": lit(len(columns)),
            "missing_cells": missing_cells,
            "missing_share": try_divide(missing_cells, row_count * len(columns)),
            "duplicate_rows": duplicate_count,
            "duplicate_share": try_divide(duplicate_count, row_count),
        }

    metrics_by_scope = {
        scope: build_metrics(col(name)) for scope, name in count_cols.items()
    }
    return distinct_rows.agg(stack_cases("scope", metrics_by_scope))


def count_null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per `pattern`: the comma-separated names of their null columns, or `none`."""
    null_cols = array_compact(array(*(when(col(name), name) for name in columns)))
    patterns = (
        df.select(*(isnull(name).alias(name) for name in columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("_rows"))
        .select(
            when(size(null_cols) > 0, array_join(null_cols, ","))
            .otherwise("none")
            .alias("pattern"),
            size(null_cols).alias("missing_columns"),
            col("_rows").alias("row_count"),
        )
    )
    share = col("row_count") / col("all_rows")
    return (
        with_total(patterns, "row_count", "all_rows")
        .withColumn("share", share)
        .drop("all_rows")
    )


def find_top_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    row_id_col: str,
    file_col: str,
    limit: int = 20,
) -> DataFrame:
    """Return the largest duplicate groups on `columns`, with their `copies` and `files` counts.

    The first scan finds the groups by fingerprint alone. The second fetches the column values and
    counts distinct files for the reported groups only.
    """

    def get_top_groups(
        input_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        groups = input_df.groupBy(*keys).agg(
            F.min(row_id_col).alias("first_row_id"),
            F.count("*").alias("copies"),
            *extra_aggs,
        )
        duplicates = groups.filter(col("copies") > 1)
        return first_rows(duplicates, [-col("copies"), "first_row_id"], limit)

    hashed_df = df.select("*", *fingerprint_columns(columns))
    # Safe to broadcast: at most `limit` rows.
    top_hashes = broadcast(
        get_top_groups(hashed_df, _FINGERPRINT_COLUMNS).select(*_FINGERPRINT_COLUMNS)
    )
    return get_top_groups(
        hashed_df.join(top_hashes, _FINGERPRINT_COLUMNS),
        columns,
        count_distinct(file_col).alias("files"),
    )
