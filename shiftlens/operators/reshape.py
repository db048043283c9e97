"""Reshape DataFrames: transform, select and unpivot columns, and union tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, least, lit, struct
from pyspark.sql.types import NumericType

from shiftlens.functions.text import format_as_string

Rule = Callable[[Column], Column]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def rewrite_columns(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Replace each column in `rules` with the result of applying its rule."""
    spark = df.sparkSession
    return df.withColumns(
        {name: _cached_rule_expr(spark, name, rule) for name, rule in rules.items()}
    )


def map_columns(df: DataFrame, columns: Iterable[str], rule: Rule) -> DataFrame:
    """Replace each of `columns` with the result of applying `rule`."""
    return rewrite_columns(df, dict.fromkeys(columns, rule))


def cast_to_text(
    df: DataFrame, columns: Iterable[str], missing: str | None = None
) -> DataFrame:
    """Cast `columns` to strings, filling nulls with `missing` if provided."""
    types = {field.name: field.dataType for field in df.schema}
    exprs = {name: format_as_string(col(name), types[name]) for name in columns}
    if missing is not None:
        exprs = {name: coalesce(expr, lit(missing)) for name, expr in exprs.items()}
    return df.withColumns(exprs)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing any null, evaluating each column only once.

    Spark pushes a plain filter below the projection that feeds it, which evaluates expensive
    columns twice. The generator blocks this predicate pushdown.
    """
    return df.select(inline(array(struct(*df.columns)))).dropna()


def select_by_position(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Select the columns in the slice `start:stop`; out-of-range bounds are clipped."""
    return df.select(*df.columns[start:stop])


def stack_cases(
    key_col: str, cases: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Build a generator that emits one row per case: its key as `key_col`, then its values."""
    structs = [
        struct(
            lit(key).alias(key_col),
            *(value.alias(name) for name, value in values.items()),
        )
        for key, values in cases.items()
    ]
    return inline(array(*structs))


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Mismatched numeric types are widened. Columns with any other type conflict are cast to string,
    so that no value is lost to a failed cast.
    """
    types_by_column = defaultdict(set)
    for table in tables:
        for field in table.schema:
            is_numeric = isinstance(field.dataType, NumericType)
            types_by_column[field.name].add(
                "number" if is_numeric else field.dataType.simpleString()
            )
    aligned = (
        cast_to_text(
            table, [name for name in table.columns if len(types_by_column[name]) > 1]
        )
        for table in tables
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )


@lru_cache(maxsize=512)
def _cached_rule_expr(_session: SparkSession, name: str, rule: Rule) -> Column:
    """Return a rule's expression, cached per session because building it takes many JVM calls."""
    expr = rule(col(name))
    # Subexpression elimination generates a separate method for a repeated expression. Otherwise a
    # wide table's rules form one method too large to JIT-compile and run several times slower.
    return least(expr, expr)
