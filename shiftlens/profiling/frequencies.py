"""The frequency table from which the exact column profiles are derived."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    grouping,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from shiftlens.operators.grouping import sum_or_zero
from shiftlens.operators.reshape import cast_to_text, stack_cases

Scopes = Mapping[str, Column]

COLUMN_KEY = ("scope", "column_name", "data_type")

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def all_rows() -> Scopes:
    """Return a single scope that matches every row."""
    return {"all": lit(True)}


def name_at(names: Sequence[str], index_column: str) -> Column:
    """Return the element of `names` at the zero-based index in `index_column`."""
    return get(lit(list(names)), index_column)


def value_frequencies(
    df: DataFrame,
    columns: Sequence[str],
    scopes: Scopes | None = None,
    column_groups: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Count every value of every column in every scope, in a single scan.

    The result has `COLUMN_KEY`, `value_text` and `frequency`. Each scope and column has a row for
    null, even with frequency 0, so that empty ones still appear in a profile. `column_groups` may
    list groups of correlated columns to pre-aggregate together; see `weighted_cells`.
    """
    scopes = scopes or all_rows()
    scope_columns = {scope: f"_in_{i}" for i, scope in enumerate(scopes)}
    weights = (
        condition.cast("long").alias(scope_columns[scope])
        for scope, condition in scopes.items()
    )
    null_rows = df.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int")
    )
    counts = (
        weighted_cells(df.select(*columns, *weights), columns, column_groups)
        .unionByName(null_rows.toDF("_column"), allowMissingColumns=True)
        .groupBy("_column", "value_text")
        .agg(*(sum_or_zero(name).alias(name) for name in scope_columns.values()))
    )
    dtypes = dict(df.dtypes)
    return counts.select(
        name_at(columns, "_column").alias("column_name"),
        name_at([dtypes[name] for name in columns], "_column").alias("data_type"),
        "value_text",
        stack_cases(
            "scope",
            {scope: {"frequency": col(name)} for scope, name in scope_columns.items()},
        ),
    ).filter((col("frequency") > 0) | col("value_text").isNull())


def weighted_cells(
    df: DataFrame, columns: Sequence[str], column_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Unpivot `columns` into `_column` and `value_text`, keeping all other columns as weights.

    Given disjoint `column_groups`, rows are pre-aggregated by each group and by each remaining
    column. Values are then cast to strings and counted once per combination, not once per row.
    """
    weights = [name for name in df.columns if name not in columns]
    groups = [[name for name in group if name in columns] for group in column_groups]
    groups = [group for group in groups if len(group) > 1]
    if not groups:
        cells = posexplode(array(*columns)).alias("_column", "value_text")
        return cast_to_text(df, columns).select(*weights, cells)

    groups += [[name] for name in columns if not any(name in group for group in groups)]
    group_index = coalesce(
        *(when(grouping(group[0]) == 0, i) for i, group in enumerate(groups))
    )
    sums = (F.sum(name).alias(name) for name in weights)
    combinations = df.groupingSets(groups, *columns).agg(
        group_index.alias("_group"), *sums
    )

    def build_cell(name: str) -> Column:
        column_index = lit(columns.index(name)).alias("_column")
        return struct(column_index, col(name).alias("value_text"))

    group_cells = (
        when(col("_group") == i, array(*map(build_cell, g)))
        for i, g in enumerate(groups)
    )
    return cast_to_text(combinations, columns).select(
        *weights, inline(coalesce(*group_cells))
    )


def is_integer_column() -> Column:
    """Return whether a frequency table row describes an integer column."""
    return col("data_type").isin(*_INTEGER_TYPES)


def is_numeric_column() -> Column:
    """Return whether a frequency table row describes a numeric column."""
    data_type = col("data_type")
    return (
        is_integer_column()
        | data_type.isin("float", "double")
        | data_type.startswith("decimal")
    )


def number() -> Column:
    """Return a frequency table row's value as a double, or null for a non-numeric column."""
    return when(is_numeric_column(), col("value_text").try_cast("double"))
