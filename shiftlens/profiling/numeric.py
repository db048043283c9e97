"""Distributions of numeric columns. Non-finite values are ignored."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shiftlens.functions.text import finite_or_null
from shiftlens.operators.grouping import sum_or_zero
from shiftlens.operators.ordering import percentile, running_totals
from shiftlens.profiling.frequencies import is_numeric_column, name_at, number

PERCENTS = (5, 25, 50, 75, 95)


def finite_double(name: str) -> Column:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return finite_or_null(col(name).cast("double"))


def numeric_profile(frequencies: DataFrame) -> DataFrame:
    """Compute moments and exact percentiles of the numeric columns in a `value_frequencies` result.

    `stddev`, `skewness` and the excess `kurtosis` are the sample-adjusted estimates, and null
    where there are too few values. The last two are also null for a constant column.
    """
    group_keys = ["scope", "column_name"]
    value, weight = col("value"), col("weight")
    counts = (
        frequencies.filter(is_numeric_column())
        .withColumn("value", finite_or_null(number()))
        .withColumn("weight", when(value.isNotNull(), col("frequency")).otherwise(0))
        .select(*group_keys, value, weight, (value * weight).alias("mass"))
    )
    mean = try_divide("mass_total", "weight_total")
    stats = (
        running_totals(counts, group_keys, ["value"], ["weight", "mass"])
        .groupBy(*group_keys)
        .agg(
            F.sum(weight).alias("n"),
            sum_or_zero(when(value == 0, weight)).alias("zeros"),
            sum_or_zero(when(value < 0, weight)).alias("negatives"),
            F.max(mean).alias("mean"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(
                percentile("value", "weight", p / 100).alias(f"p{p:02}")
                for p in PERCENTS
            ),
            *(
                F.sum(weight * F.pow(value - mean, k)).alias(f"sum{k}")
                for k in (2, 3, 4)
            ),
        )
    )
    n = col("n").cast("double")
    has_variance = col("min_value") < col("max_value")
    m2, m3, m4 = (col(f"sum{k}") / n for k in (2, 3, 4))
    stddev = when(has_variance, sqrt(col("sum2") / (n - 1))).otherwise(0.0)
    skewness = try_divide(m3, F.pow(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2)
    kurtosis = (
        ((n + 1) * (try_divide(m4, m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return stats.select(
        *group_keys,
        "n",
        "zeros",
        "negatives",
        "mean",
        when(n > 1, stddev).alias("stddev"),
        "min_value",
        *(f"p{p:02}" for p in PERCENTS),
        "max_value",
        (col("p75") - col("p25")).alias("iqr"),
        when(has_variance & (n > 2), skewness).alias("skewness"),
        when(has_variance & (n > 3), kurtosis).alias("kurtosis"),
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Compute equal-width histograms, including empty bins. A constant column has a single bin."""
    cells = posexplode(array(*map(finite_double, columns))).alias("group", "x")
    counts = _bin_counts(df.select(cells), ["x"], bins)
    frequency_by_bin = map_from_entries(collect_list(struct("bin_x", "frequency")))
    low = col("low_x")
    high = col("high_x")
    bin_index = col("bin")
    last_bin = when(low < high, bins - 1).otherwise(0)
    return (
        counts.groupBy("group", low, high)
        .agg(frequency_by_bin.alias("filled"))
        .withColumn("bin", explode(sequence(lit(0), last_bin)))
        .select(
            name_at(columns, "group").alias("column_name"),
            "bin",
            (low + bin_index * (high - low) / bins).alias("lower_edge"),
            (low + (bin_index + 1) * (high - low) / bins).alias("upper_edge"),
            zeroifnull(col("filled")[bin_index]).alias("frequency"),
        )
    )


def interactions(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Return the non-empty bins of a two-dimensional histogram for each pair of columns."""
    counts = _bin_counts(
        df.select(explode_pairs([finite_double(c) for c in columns])), ["x", "y"], bins
    )
    return counts.select(*pair_names(columns), "bin_x", "bin_y", "frequency")


def explode_pairs(values: Sequence[Column]) -> Column:
    """Explode `values` into one row per pair, with columns `group` (the pair index), `x` and `y`."""
    pairs = [
        struct(lit(pair_index).alias("group"), x.alias("x"), y.alias("y"))
        for pair_index, (x, y) in enumerate(combinations(values, 2))
    ]
    return inline(array(*pairs))


def pair_names(columns: Sequence[str]) -> list[Column]:
    """Return `column_x` and `column_y` for the pair index produced by `explode_pairs`."""
    x_names, y_names = zip(*combinations(columns, 2), strict=True)
    return [
        name_at(x_names, "group").alias("column_x"),
        name_at(y_names, "group").alias("column_y"),
    ]


def _bin_counts(points: DataFrame, axes: Sequence[str], bins: int) -> DataFrame:
    """Count points with no null coordinate per `group` and bin, over the group's min-max range."""

    def get_bin_index(axis: str) -> Column:
        low = col(f"low_{axis}")
        high = col(f"high_{axis}")
        scaled = least(bins * (col(axis) - low) / (high - low), lit(bins - 1))
        return when(low < high, scaled.cast("int")).otherwise(0).alias(f"bin_{axis}")

    points = points.dropna(subset=list(axes))
    bounds = points.groupBy("group").agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in axes),
        *(F.max(axis).alias(f"high_{axis}") for axis in axes),
    )
    # Safe to broadcast: `bounds` has one row per column or pair, regardless of the table size.
    return (
        points.join(broadcast(bounds), "group")
        .groupBy(*bounds.columns, *map(get_bin_index, axes))
        .agg(count("*").alias("frequency"))
    )
