"""Pairwise correlation and association metrics. Each pair uses rows where both are non-null."""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shiftlens.operators.joins import fits_broadcast, lookup
from shiftlens.operators.ordering import running_totals
from shiftlens.operators.reshape import cast_to_text, stack_cases
from shiftlens.profiling.frequencies import Scopes, all_rows
from shiftlens.profiling.numeric import finite_double, pair_names, explode_pairs
from shiftlens.workspace import materialize


def correlations(
    df: DataFrame, columns: Sequence[str], scopes: Scopes | None = None
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each scope and pair of numeric columns.

    Both are exact, and null if a column is constant. They are computed from the counts of
    distinct value pairs, so even a heavily skewed value is ranked only once.
    """
    scopes = scopes or all_rows()
    weights = {scope: f"w{i}" for i, scope in enumerate(scopes)}
    pair_counts = materialize(
        df.groupBy(*(finite_double(name).alias(f"_{name}") for name in columns))
        .agg(
            *(
                count_if(predicate).alias(weights[scope])
                for scope, predicate in scopes.items()
            )
        )
        .select(explode_pairs([col(f"_{name}") for name in columns]), *weights.values())
        .dropna(subset=["x", "y"])
        .groupBy("group", "x", "y")
        .agg(*(F.sum(w).alias(w) for w in weights.values()))
    )
    centred = materialize(_centred_values(pair_counts, list(weights.values())))
    can_broadcast = fits_broadcast(centred)
    for axis, other_axis in (("x", "y"), ("y", "x")):
        axis_values = centred.filter(col("axis") == axis).select(
            "group", col("value").alias(axis), col("centred").alias(f"centred_{axis}")
        )
        pair_counts = lookup(
            pair_counts,
            axis_values,
            ["group", axis],
            spread_by=[other_axis],
            table_fits=can_broadcast,
        )

    def weighted_corr(weight_col: str, measure: str) -> Column:
        w = col(weight_col)
        x, y = (col(f"centred_{axis}.{weight_col}_{measure}") for axis in "xy")
        return try_divide(
            F.sum(w * x * y), sqrt(F.sum(w * x * x)) * sqrt(F.sum(w * y * y))
        )

    def build_metrics(weight_col: str) -> dict[str, Column]:
        # A constant column has centred ranks of exactly 0; centred values may have rounding error.
        spearman = weighted_corr(weight_col, "rank")
        pearson = when(spearman.isNotNull(), weighted_corr(weight_col, "value"))
        return {
            "n": zeroifnull(F.sum(weight_col)),
            "pearson": pearson,
            "spearman": spearman,
        }

    return (
        pair_counts.unionByName(_all_pairs(df, columns), allowMissingColumns=True)
        .groupBy("group")
        .agg(
            stack_cases(
                "scope", {scope: build_metrics(w) for scope, w in weights.items()}
            )
        )
        .select("scope", *pair_names(columns), "n", "pearson", "spearman")
    )


def associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V, to six decimals, per categorical column pair.

    Chi-square is `n * (sum(cell^2 / (row total * column total)) - 1)`. Empty cells contribute
    nothing in this form, so the dense contingency table is never built.
    """
    combination_counts = df.groupBy(*columns).agg(count("*").alias("_rows"))
    pair_counts = materialize(
        cast_to_text(combination_counts, columns)
        .select(explode_pairs([col(name) for name in columns]), "_rows")
        .dropna(subset=["x", "y"])
        .groupBy("group", "x", "y")
        .agg(F.sum("_rows").alias("cell"))
    )
    x_totals = pair_counts.groupBy("group", "x").agg(F.sum("cell").alias("x_total"))
    y_totals = (
        lookup(pair_counts, x_totals, ["group", "x"], spread_by=["y"])
        .groupBy("group", "y")
        .agg(
            F.sum("cell").alias("y_total"),
            (F.sum(F.pow("cell", 2) / col("x_total")) / F.sum("cell")).alias("fit"),
        )
    )
    pair_stats = (
        x_totals.unionByName(y_totals, allowMissingColumns=True)
        .unionByName(_all_pairs(df, columns), allowMissingColumns=True)
        .groupBy("group")
        .agg(
            zeroifnull(F.sum("y_total")).alias("n"),
            count("x").alias("levels_x"),
            count("y").alias("levels_y"),
            greatest(F.sum("fit") - 1, lit(0.0)).alias("phi_square"),
        )
    )
    min_dof = least("levels_x", "levels_y") - 1
    phi_square = when(min_dof > 0, col("phi_square"))
    return pair_stats.select(
        *pair_names(columns),
        "n",
        "levels_x",
        "levels_y",
        F.round(phi_square * col("n"), 6).alias("chi_square"),
        F.round(sqrt(try_divide(phi_square, min_dof)), 6).alias("cramers_v"),
    )


def _all_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one placeholder row per column pair, so pairs without data are still reported."""
    pair_ids = df.sparkSession.range(comb(len(columns), 2), numPartitions=1)
    return pair_ids.select(col("id").cast("int").alias("group"))


def _centred_values(pair_counts: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Compute the mean-centred value and mean-centred average rank for each weight column,
    per column pair, axis and value.
    """
    value = col("value")
    weighted_value_cols = [f"{w}_mass" for w in weights]
    marginals = (
        pair_counts.select(
            "group", *weights, stack_cases("axis", {a: {"value": col(a)} for a in "xy"})
        )
        .groupBy("group", "axis", "value")
        .agg(*(F.sum(w).alias(w) for w in weights))
        .withColumns({f"{w}_mass": col(w) * value for w in weights})
    )
    centred_cols = []
    for w in weights:
        mean = try_divide(f"{w}_mass_total", f"{w}_total")
        rank = col(f"{w}_before") + (col(w) - col(f"{w}_total")) / 2
        centred_cols += [(value - mean).alias(f"{w}_value"), rank.alias(f"{w}_rank")]
    ranked = running_totals(
        marginals, ["group", "axis"], ["value"], [*weights, *weighted_value_cols]
    )
    return ranked.select(
        "group", "axis", "value", struct(*centred_cols).alias("centred")
    )
