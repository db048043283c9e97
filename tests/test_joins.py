"""Lookups return the same rows as a plain join and salt hot keys when they cannot broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import (
    array,
    col,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from shiftlens.operators import joins
from tests.support.compare import collect_sorted_tuples

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 7 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 4 == 1, col("id") % 97)
    return spark.range(ROWS).withColumn("key", key)


@pytest.fixture
def labels(spark):
    rows = [(7, "hot"), (7, "twice"), (8, "cold"), (None, "none"), (500, "unused")]
    return spark.createDataFrame(rows, "key bigint, label string")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, labels, how, nulls_match):
    join_condition = (
        skewed.key.eqNullSafe(labels.key) if nulls_match else skewed.key == labels.key
    )
    unsalted = skewed.join(labels, join_condition, how)
    expected = unsalted.select("id", skewed.key, *{"label"} & set(unsalted.columns))
    salted = joins.lookup(
        skewed, labels, ["key"], how, spread_by=["id"], nulls_match=nulls_match
    )
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(expected)


def test_salting_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT, "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    df = session.range(ROWS).withColumn("key", key)
    lookup_df = session.range(ROWS).toDF("key")

    joined = joins.lookup(df, lookup_df, ["key"], spread_by=["id"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 6


@pytest.mark.parametrize(
    ("limit", "fits"), [("10MB", True), ("20k", True), ("10240b", False), ("-1", False)]
)
def test_fits_broadcast_measures_actual_data_size(spark, limit, fits):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT, limit)
    text = repeat(lit("x"), 400)
    df = session.range(10).select(text.alias("a"), struct(array(text, text)).alias("b"))
    assert joins.fits_broadcast(df) is fits


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_key_set_distinguishes_adjacent_keys(spark, key_type):
    keys = [-(2**63), *range(-130, 130), 2**63 - 1]
    df = spark.createDataFrame([(key % 2, key) for key in keys], "week int, key bigint")
    df = df.withColumn("key", col("key").cast(key_type))
    lookup_df = df.filter(col("key").cast("bigint") % 3 != 0).withColumn("week", lit(1))

    marked = joins.KeySet(lookup_df, ["week", "key"]).mark(
        df, "hit", spread_by=["week"]
    )
    hits = {int(row.key): row.hit for row in marked.collect()}
    assert hits == {key: int(key % 3 != 0 and key % 2 == 1) for key in keys}


def test_mark_ignores_null_keys_but_matching_is_null_safe(spark, labels):
    df = spark.createDataFrame(
        [(1, 7), (2, None), (3, 9), (4, 9)], "id int, key bigint"
    )
    key_set = joins.KeySet(labels, ["key"])
    marked = key_set.mark(df, "hit", spread_by=["id"])
    matching = key_set.matching(df, spread_by=["id"])

    assert collect_sorted_tuples(marked, "id", "hit") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert collect_sorted_tuples(matching) == [(1, 7), (2, None)]
    assert collect_sorted_tuples(joins.orphan_keys(df, labels, ["key"], "rows")) == [
        (9, 2)
    ]
    orphans = joins.orphan_keys(df, labels.dropna(), ["key"], "rows")
    assert collect_sorted_tuples(orphans) == [(None, 1), (9, 2)]
