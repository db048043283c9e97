"""Equi-depth bucketing: split ordered columns into ranges (slabs) with similar row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from shiftlens.operators.ordering import running_totals
from shiftlens.operators.reshape import stack_cases


def compute_slab_boundaries(
    df: DataFrame, axes: Mapping[str, Column], num_slabs: int
) -> dict[str, list[int]]:
    """Return the sorted lower bounds of all slabs except the first, for each of the integer `axes`.

    Boundaries come from exact counts, with nulls sorted first. Equal values always share a slab. A
    value that would overflow its slab by more than half the target size gets its own slab, so each
    slab holds either a single value or at most 1.5 times the target row count. There are at most
    `2 * num_slabs` slabs per axis.
    """
    axis_values = stack_cases(
        "axis", {name: {"value": axis.cast("long")} for name, axis in axes.items()}
    )
    counts = (
        df.select(axis_values).groupBy("axis", "value").agg(count("*").alias("rows"))
    )
    target_size = col("rows_total") / num_slabs
    slab_id = floor(col("rows_before") / target_size)
    overflows_slab = (col("rows_before") + col("rows")) / target_size > slab_id + 1.5
    boundary_rows = (
        running_totals(counts, ["axis"], ["value"], ["rows"])
        .groupBy("axis", slab_id, overflows_slab)
        .agg(F.min("value").alias("value"), F.min("rows_before").alias("rows_before"))
        .filter(col("rows_before") > 0)
        .collect()
    )
    return {
        name: sorted(row.value for row in boundary_rows if row.axis == name)
        for name in axes
    }


def slab_index(value: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Return the slab index of `value` using binary search. Nulls map to the first slab."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_index = slab_index(value, boundaries[mid + 1 :], offset + mid + 1)
    return when(value >= boundaries[mid], upper_index).otherwise(
        slab_index(value, boundaries[:mid], offset)
    )
