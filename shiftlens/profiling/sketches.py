"""Approximate profiling for very large tables, using a single scan and shuffling only sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from shiftlens.operators.reshape import cast_to_text, stack_cases
from shiftlens.profiling.frequencies import Scopes, all_rows, name_at
from shiftlens.profiling.numeric import PERCENTS, finite_double

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_REGISTER_BITS = 14

# Sketches are first merged within this many salt buckets, so no single task merges them all.
_MERGE_SALT_BUCKETS = 256

# A KLL sketch of size k has a normalized rank error below this factor / k, with 99% confidence.
_RANK_ERROR_FACTOR = 3.3

# A frequent-items sketch of n values with m counters overcounts by at most this factor * n / m.
_OVERCOUNT_FACTOR = 3.5


def merge_salt() -> Column:
    """Return a salt to group by in the first stage of a two-stage sketch merge."""
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("_lane")


def hash_for_sketch(value: Column | str) -> Column:
    """Hash a value of any type to an integer for `distinct_sketch`, preserving nulls."""
    return when(isnotnull(value), xxhash64(value))


def distinct_sketch(hash_col: Column | str) -> Column:
    """Aggregate hashed values into a HyperLogLog sketch that can be stored and merged."""
    return hll_sketch_agg(hash_col, _HLL_REGISTER_BITS)


def approx_distinct(
    df: DataFrame, columns: Sequence[str], scopes: Scopes | None = None
) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count per scope and column.

    Each row updates one sketch per column, keyed by scope combination; these are merged per scope.
    """
    scopes = scopes or all_rows()
    flag_cols = {scope: f"_in_{i}" for i, scope in enumerate(scopes)}
    hashed_df = df.select(
        *(predicate.alias(flag_cols[scope]) for scope, predicate in scopes.items()),
        *(hash_for_sketch(name).alias(name) for name in columns),
    )
    # Add an all-null row to every scope so that empty scopes still appear in the result.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        *(lit(True).alias(flag_col) for flag_col in flag_cols.values())
    )
    aggs_by_column = {
        name: {"non_null": count(name), "sketch": distinct_sketch(name)}
        for name in columns
    }
    membership = {
        scope: {"is_member": col(flag_col)} for scope, flag_col in flag_cols.items()
    }
    return (
        hashed_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(merge_salt(), *flag_cols.values())
        .agg(stack_cases("column_name", aggs_by_column))
        .select("column_name", "non_null", "sketch", stack_cases("scope", membership))
        .filter("is_member")
        .groupBy("scope", "column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    percentiles: Sequence[int] = PERCENTS,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate percentiles per column and group. Each estimate is a finite value from the group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketch_size = math.ceil(_RANK_ERROR_FACTOR / rank_error)
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    estimates = kll_sketch_get_quantile_double(merged_sketch, lit(probabilities))
    exploded = posexplode(array(*map(finite_double, columns))).alias(
        "_column", "_value"
    )
    return (
        df.select(*group_cols, exploded)
        .filter(col("_value").isNotNull())
        .groupBy(merge_salt(), *group_cols, "_column")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("_value", sketch_size).alias("sketch"),
        )
        .groupBy(*group_cols, "_column")
        .agg(F.sum("n").alias("n"), posexplode(estimates).alias("_at", "estimate"))
        .select(
            *group_cols,
            name_at(columns, "_column").alias("column_name"),
            get(lit(list(percentiles)), "_at").alias("percentile"),
            "n",
            "estimate",
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find all values with a relative frequency of at least `min_share`, and none below half of it.

    The error in `approx_count` is at most `min_share / 4` times the column's non-null count.
    """
    max_error = min_share / 4
    max_items_tracked = lit(math.ceil(_OVERCOUNT_FACTOR / max_error))
    top_k = lit(math.ceil(2 / min_share))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        cast_to_text(df, columns)
        .select(posexplode(array(*columns)).alias("_column", "value"))
        .filter(col("value").isNotNull())
        .groupBy(merge_salt(), "_column")
        .agg(
            count("*").alias("non_null"),
            call_function(
                "approx_top_k_accumulate", col("value"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("_column")
        .agg(
            F.sum("non_null").alias("non_null"),
            inline(call_function("approx_top_k_estimate", merged_sketch, top_k)),
        )
        .filter(col("count") >= (min_share - max_error) * col("non_null"))
        .select(
            name_at(columns, "_column").alias("column_name"),
            col("item").alias("value_text"),
            "non_null",
            col("count").alias("approx_count"),
        )
    )
