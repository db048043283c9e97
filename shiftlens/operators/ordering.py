"""Exact ranks and percentiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, spark_partition_id, when, zeroifnull

from shiftlens.operators.joins import join_on
from shiftlens.workspace import materialize


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add two columns per weight `w`: `w_before`, its sum over the group's preceding rows
    in `order`, and `w_total`, its sum over the whole group.

    Rows are range-partitioned, so a large group spans many similarly sized partitions. Each is
    summed independently, and only the subtotals go through a per-group window. `order` must
    uniquely identify the rows within a group.
    """
    # Range bounds are sampled; materialize so that both reads below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            *range_keys,
            *(
                zeroifnull(F.sum(w).over(preceding_ranges)).alias(f"{w}_before")
                for w in weights
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weights),
        )
    )
    totals = {
        f"{w}_before": col(f"{w}_before") + zeroifnull(F.sum(w).over(preceding_rows))
        for w in weights
    }
    return (
        join_on(partitioned, offsets, range_keys, nulls_match=True)
        .withColumns(totals)
        .drop("_range")
    )


def percentile(value_col: str, weight_col: str, fraction: float) -> Column:
    """Build an exact percentile aggregate over the `running_totals` of value counts, using linear
    interpolation at position `fraction * (n - 1)` of the sorted values.
    """
    position = (col(f"{weight_col}_total") - 1) * fraction

    def value_at(index: Column) -> Column:
        return F.max(when(col(f"{weight_col}_before") <= index, col(value_col)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    alpha = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - alpha) + upper * alpha)
