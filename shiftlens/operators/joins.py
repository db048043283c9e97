"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from shiftlens.operators.grouping import bit_set, sum_or_zero
from shiftlens.operators.tasks import task_count
from shiftlens.workspace import materialize, materialize_as_table

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
_FIELD_BYTES = 8

# Salt buckets for hot keys are sized so that this many fill an average shuffle partition.
_SALTS_PER_PARTITION = 4

# Stream-side rows a hash join task may process for each build-side row it may hold.
_STREAM_TO_BUILD_RATIO = 8


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on shared column names, keeping the left side's keys and column order."""
    right_keys = {key: f"_right_{key}" for key in on}
    equal = equal_null if nulls_match else operator.eq
    conditions = (
        equal(col(key), col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def fits_broadcast(table: DataFrame) -> bool:
    """Scan `table` to check whether its size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = _broadcast_limit(table.sparkSession)
    if threshold <= 0:
        return False
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in table.schema
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
    table_fits: bool | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup `table` with few rows per key.

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, and hot
    keys are salted by a hash of the `spread_by` columns, which must vary within a key. Adaptive
    query execution cannot handle this skew because it does not split joins that read an aggregate.

    The size check and hot key detection run eagerly as Spark jobs. If `fits_broadcast` has already
    been called, pass its result as `table_fits`. `strategy` is the hint for the shuffle
    join: `merge`, which can spill, or `shuffle_hash`, which avoids a sort.
    """
    if table_fits is None:
        table_fits = fits_broadcast(table)
    if table_fits:
        return join_on(df, broadcast(table), on, how, nulls_match=nulls_match)

    skewed_keys = materialize(hot_keys(df, on).repartition(1))
    salted_df = with_salt(df, skewed_keys, on, spread_by)
    salted_table = explode_salts(table, skewed_keys, on)
    # The hint stops Spark from broadcasting the oversized table if it underestimates its size.
    joined = join_on(
        salted_df,
        salted_table.hint(strategy),
        [*on, "_salt"],
        how,
        nulls_match=nulls_match,
    )
    return joined.drop("_salt")


def lookup_combinations(
    df: DataFrame,
    on: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run several lookups on different columns of `on`, with one shuffle of `df` and no sort.

    `enrich` receives the distinct combinations of those columns, including nulls, and adds columns.
    The result is hash-joined back, with enough tasks to bound the build side of each.
    Hot keys are salted as in `lookup`. `df` is scanned twice, once eagerly during this call.
    """
    counts = materialize_as_table(df.groupBy(*on).agg(count("*").alias("_rows")))
    build_rows, stream_rows = counts.agg(count("*"), sum_or_zero("_rows")).first()
    num_tasks = task_count(
        df.sparkSession, build_rows + stream_rows // _STREAM_TO_BUILD_RATIO
    )
    num_salts = ceil(
        col("_rows") / (stream_rows // (num_tasks * _SALTS_PER_PARTITION) + 1)
    )
    skewed_keys = counts.select(*on, num_salts.alias("_pieces")).filter(
        col("_pieces") > 1
    )
    table = enrich(counts.select(*on))

    def partition_by_key(salted: DataFrame) -> DataFrame:
        # Packing the join keys into a struct makes the comparison null-safe.
        keyed = salted.withColumn("_key", struct(*on, "_salt")).drop(*on, "_salt")
        return keyed.repartition(num_tasks, "_key")

    build_df = partition_by_key(explode_salts(table, skewed_keys, on)).hint(
        "shuffle_hash"
    )
    joined = join_on(
        partition_by_key(with_salt(df, skewed_keys, on, spread_by)),
        build_df,
        ["_key"],
        "left",
    )
    return joined.select("*", "_key.*").select(*df.columns, *table.drop(*on).columns)


def hot_keys(
    df: DataFrame, on: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Find keys too large for one salt bucket, with the number of salts each needs as `_pieces`.

    Bucket size is a fixed fraction of the total row count, which bounds the number of hot keys, so
    the result is safe to broadcast. `num_partitions` defaults to `spark.sql.shuffle.partitions`.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.groupBy(*on).agg(count("*").alias("_rows"))
    bucket_size = counts.agg(
        ceil(F.sum("_rows") / (num_partitions * _SALTS_PER_PARTITION))
    ).scalar()
    num_salts = ceil(col("_rows") / bucket_size).alias("_pieces")
    return counts.select(*on, num_salts).filter(col("_pieces") > 1)


def with_salt(
    df: DataFrame, skewed_keys: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add `_salt`: a hash bucket of `spread_by` for keys in `skewed_keys`, and 0 otherwise."""
    salt = pmod(xxhash64(*spread_by), coalesce("_pieces", lit(1)))
    joined = join_on(df, broadcast(skewed_keys), on, "left", nulls_match=True)
    return joined.withColumn("_salt", salt).drop("_pieces")


def explode_salts(
    table: DataFrame, skewed_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Replicate each row for every `_salt` that `with_salt` can assign to its key."""
    salts = sequence(lit(0), coalesce("_pieces", lit(1)) - 1)
    joined = join_on(table, broadcast(skewed_keys), on, "left", nulls_match=True)
    return joined.withColumn("_salt", explode(salts)).drop("_pieces")


class KeySet:
    """A table's distinct keys, materialized once for repeated membership tests.

    If the last key column is an integer, 64 consecutive values are packed into one bitmask row.
    For sequential IDs, this fits many times more keys into a broadcast, which avoids shuffling
    the probe side. Key columns must have the same names and types on both sides.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        *self._leading, self._last = on
        key = col(self._last)
        if isinstance(table.schema[self._last].dataType, IntegralType):
            self._word = shiftright(key, 6)
            self._bit = zeroifnull(key.bitwiseAND(63).cast("int"))
        else:
            self._word, self._bit = key, lit(0)
        grouped = table.groupBy(*self._leading, self._word.alias("_word"))
        self._masks = materialize(grouped.agg(bit_set(self._bit).alias("_mask")))
        self._fits = fits_broadcast(self._masks)

    def mark(
        self,
        df: DataFrame,
        output_col: str,
        *,
        spread_by: Sequence[str],
        nulls_match: bool = False,
    ) -> DataFrame:
        """Add `output_col`: 1 if the row's key is in the set, else 0."""
        joined = lookup(
            df.withColumn("_word", self._word),
            self._masks,
            [*self._leading, "_word"],
            spread_by=[self._last, *spread_by],
            nulls_match=nulls_match,
            table_fits=self._fits,
        )
        is_member = bit_get(zeroifnull("_mask"), self._bit).cast("int")
        return joined.withColumn(output_col, is_member).drop("_word", "_mask")

    def matching(self, df: DataFrame, *, spread_by: Sequence[str]) -> DataFrame:
        """Keep the rows whose key is in the set, using null-safe equality."""
        flagged = self.mark(df, "_is_member", spread_by=spread_by, nulls_match=True)
        return flagged.filter(col("_is_member") == 1).drop("_is_member")


def orphan_keys(
    df: DataFrame, other: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Return the keys of `df` missing from `other`, with row counts, using null-safe equality."""
    counts = df.groupBy(*on).agg(count("*").alias(output_col))
    return join_on(
        counts, other.select(*on).distinct(), on, "left_anti", nulls_match=True
    )


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get(BROADCAST_LIMIT).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes: a fixed-width field plus any variable-length data."""
    if isinstance(data_type, StructType):
        return _FIELD_BYTES + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return _FIELD_BYTES + zeroifnull(octet_length(value.try_cast("string")))
    return lit(_FIELD_BYTES)
