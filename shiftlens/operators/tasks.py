"""Repartitioning by row count to limit task size.

Rosters compress to a few bytes per row. Spark sizes its tasks by compressed bytes, so one task can
get tens of millions of rows, far more than it can sort or hash in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, when

from shiftlens.operators.grouping import sum_or_zero

# This many narrow rows use about 100-200 MB in a sort or a hash table.
ROWS_PER_TASK = 500_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and averages at most `ROWS_PER_TASK` rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def reduce_in_bounded_tasks(
    rows: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    *,
    ranges_of: Sequence[str] = (),
) -> DataFrame:
    """Repartition `rows` to limit task size, then apply `reduce_fn`.

    `reduce_fn` is an aggregation or row selection over mostly tiny groups, each within one `key`.
    Map-side aggregation would hold a whole file split in memory without shrinking the shuffle, so
    rows are first hash-partitioned by `key`, or range-partitioned by `ranges_of` (a subset of the
    grouping columns) if given. Only hot keys, which exceed `ROWS_PER_TASK` on their own, skip the
    repartition and are reduced map-side. There are fewer hot keys than tasks.

    This call eagerly runs a Spark job to count the rows per key.
    """
    exceeds_limit = col(key).isNotNull() & (col("count") > ROWS_PER_TASK)
    agg_exprs = collect_list(when(exceeds_limit, col(key))), sum_or_zero("count")
    hot_keys, total_rows = rows.groupBy(key).count().agg(*agg_exprs).first()
    is_hot_key = col(key).isNotNull() & col(key).isin(hot_keys)
    regular_df = rows.filter(~is_hot_key)
    num_tasks = task_count(rows.sparkSession, total_rows)
    regular_df = (
        regular_df.repartitionByRange(num_tasks, *ranges_of)
        if ranges_of
        else regular_df.repartition(num_tasks, key)
    )
    return (
        reduce_fn(regular_df).union(reduce_fn(rows.filter(is_hot_key)))
        if hot_keys
        else reduce_fn(regular_df)
    )
