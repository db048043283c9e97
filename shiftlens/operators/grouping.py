"""Grouped aggregations and top-N selection that never shuffle a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def bit_set(position: Column) -> Column:
    """Aggregate a group's distinct values from 0 to 63 into a 64-bit mask."""
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), position))


def group_sizes(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str = "row_count",
    *,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Count rows per combination of `keys`, by default excluding rows with any null key."""
    filtered = df.dropna(subset=list(keys)) if drop_null_keys else df
    return filtered.groupBy(*keys).agg(count("*").alias(output_col))


def count_keys_by_table(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows per key across `tables`, with one count column named after each table.

    Replaces a full outer join of per-table counts with one aggregation. Null keys compare equal.
    """
    tagged = (
        table.select(*keys, lit(index).alias("_side"))
        for index, table in enumerate(tables.values())
    )
    counts = (
        count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)


def with_total(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the grand total of `column` to every row as `output_col`."""
    return df.withColumn(output_col, df.agg(F.sum(column)).scalar())


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to every row, like a window function but safe for skewed groups.

    Each total pairs an aggregate that can merge its partial results, such as `F.sum` or `F.min`,
    with its input. Groups are salted by a hash of `spread_by`. One representative row per salt
    bucket holds the partial aggregates, which are merged per group and propagated back to the
    bucket. This takes three shuffles but no join, extra job or second scan of `df`, so it suits
    narrow rows. Null keys compare equal.

    `spread_by` must identify the distinct rows within a group, so that a retried task picks the
    same representative.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_window = Window.partitionBy(*keys, "_piece")
    merge_window = Window.partitionBy(*keys, "_seat")

    def merge_partials(window: WindowSpec) -> dict[str, Column]:
        return {name: agg(name).over(window) for name, (agg, _) in totals.items()}

    is_first = row_number().over(salt_window.orderBy(*spread_by)) == 1
    partials = {
        name: when(is_first, agg(col).over(salt_window))
        for name, (agg, col) in totals.items()
    }
    return (
        df.withColumn("_piece", pmod(xxhash64(*spread_by), lit(num_salts)))
        .withColumns({**partials, "_seat": when(~is_first, F.col("_piece"))})
        .withColumns(merge_partials(merge_window))
        .withColumns(merge_partials(salt_window))
        .drop("_piece", "_seat")
    )


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the sum of each of `columns`."""
    return df.agg(*(sum_or_zero(name).alias(name) for name in columns))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep each group's first `limit` rows in `order`, with their 1-based `position`.

    Spark applies a rank limit of up to 1,000 in each task before the shuffle, so even a skewed
    group shuffles only `limit` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row in `order`. Null keys compare equal."""
    return top_per_group(df, keys, order, 1).drop("position")


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row in `order`. Nulls sort lowest."""
    return keep_first(df, keys, [desc(name) for name in order])


def first_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows in ascending `order`, prepending a 1-based `position`."""
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    return (
        df.orderBy(*order)
        .limit(limit)
        .agg(posexplode(sort_array(collect_list(entry))).alias("index", "entry"))
        .select((F.col("index") + 1).alias("position"), "entry.row.*")
    )
