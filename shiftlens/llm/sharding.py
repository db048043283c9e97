"""A seeded two-pass external shuffle into equal-sized shards.

The first pass hash-partitions the rows into buckets using a seeded hash. The second applies a
Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform
permutation of all rows, which is split into equal contiguous shards. Rows cross the network once
and are never sent to Python, which only generates each bucket's permutation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from shiftlens.llm.texts import map_batches
from shiftlens.operators.joins import lookup
from shiftlens.operators.ordering import running_totals
from shiftlens.workspace import materialize_as_table

BUCKET_BYTES = 64 * 2**20

# Estimated per-row overhead on top of the text size. Also bounds the number of rows per bucket.
_ROW_BYTES = 256

# Use enough buckets to distribute evenly across tasks, even for a small table.
_MIN_BUCKETS = 1024


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle `docs`, write them to a new Parquet `folder` partitioned by shard, and read it back.

    Each input row is nested in a `record` struct to avoid name collisions with the `shard` and
    `slot` columns. `slot` is a contiguous zero-based index within the shard. Shard sizes differ by
    at most one row. The order depends on the ids, texts, `seed` and `bucket_bytes`, but not on
    input partitioning or cluster size, so task retries and reruns are deterministic.

    Null ids and texts are shuffled like any other value. Duplicate rows are distributed
    independently, so they cannot skew a bucket. A very long text is not split, and grows its bucket
    by its size. If there are fewer rows than shards, some shards are empty. Empty input produces an
    empty table.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    shuffle_key = xxhash64(lit(seed), id_column, text_column).alias("draw")
    row_bytes = zeroifnull(octet_length(text_column)) + _ROW_BYTES
    keyed_rows = docs.select(struct("*").alias("record"), shuffle_key)
    keys = materialize_as_table(
        docs.groupBy(shuffle_key).agg(
            count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    total_bytes, has_collisions = keys.agg(F.sum("bytes"), F.max("rows") > 1).first()
    if has_collisions:
        unique_rows, rekeyed_rows = _resolve_shuffle_key_collisions(
            keyed_rows, keys.filter("rows > 1").select("draw")
        )
        keyed_rows = unique_rows.union(rekeyed_rows)
        keys = keys.filter("rows = 1").select("draw").union(rekeyed_rows.select("draw"))

    num_buckets = max((total_bytes or 0) // bucket_bytes + 1, _MIN_BUCKETS)
    bucket = pmod("draw", lit(num_buckets)).alias("bucket")
    bucket_counts = materialize_as_table(
        keys.groupBy(bucket).agg(count("*").alias("rows"))
    )
    permutations = running_totals(bucket_counts, [], ["bucket"], ["rows"]).withColumn(
        "order", _bucket_permutation(seed)
    )
    position = col("rows_before") + element_at("order", col("rank"))
    total_rows = col("rows_total")
    shard = _integer_divide(position * num_shards, total_rows)
    slot = position - _integer_divide(
        shard * total_rows + num_shards - 1, lit(num_shards)
    )
    sharded_rows = (
        keyed_rows.select("*", bucket)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("bucket").orderBy("draw"))
        )
        .join(permutations.hint("merge"), "bucket")
        .select("record", slot.alias("slot"), shard.cast("int").alias("shard"))
    )
    sharded_rows.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
    return docs.sparkSession.read.schema(sharded_rows.schema).parquet(folder)


def fisher_yates(length: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(length)`."""
    permutation = list(range(length))
    indices = np.arange(length - 1, 0, -1)
    for i, j in zip(indices.tolist(), rng.integers(0, indices, endpoint=True).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _resolve_shuffle_key_collisions(
    keyed_rows: DataFrame, duplicate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique shuffle key (`draw`) and the remaining rows with new keys.

    Rows that share a key are numbered in content hash order. Read order only breaks ties between
    fully identical rows, which are interchangeable, so the result is deterministic.
    """
    rows = keyed_rows.withColumn("origin", spark_partition_id())
    unique_rows, colliding_rows = (
        lookup(rows, duplicate_keys, ["draw"], how, spread_by=["origin"]).drop("origin")
        for how in ("anti", "semi")
    )
    sort_columns = {
        "content": xxhash64(col("record").cast("string")),
        "arrival": monotonically_increasing_id(),
    }
    colliding_rows = materialize_as_table(
        colliding_rows.withColumns({**sort_columns, "rows": lit(1)})
    )
    numbered_rows = running_totals(
        colliding_rows, ["draw"], list(sort_columns), ["rows"]
    )
    rekeyed_rows = numbered_rows.select(
        "record", xxhash64("draw", "rows_before").alias("draw")
    )
    return unique_rows, materialize_as_table(rekeyed_rows)


def _bucket_permutation(seed: int) -> Column:
    """Generate a permutation of length `rows` for each `bucket`, using an RNG seeded per bucket."""
    return_type = pa.list_(pa.int32())

    def generate_permutations(batches):
        for bucket in (bucket for batch in batches for bucket in batch.to_pylist()):
            rng = np.random.default_rng([seed % 2**64, bucket["bucket"]])
            yield pa.array([fisher_yates(bucket["rows"], rng)], return_type)

    return map_batches(generate_permutations, struct("bucket", "rows"), return_type)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
