"""Test the generic DataFrame operators against brute-force results on small inputs."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit

from shiftlens.operators import grouping, ordering, reshape, timelines
from shiftlens.operators.sampling import stratified_sample
from shiftlens.profiling.roster import run_sample_by_segment
from tests.support.compare import collect_sorted_tuples


def test_group_totals_handle_skewed_and_null_keys(spark):
    rows = [(n, n % 7 if n % 2 else None if n % 3 else 99) for n in range(200)]
    df = spark.createDataFrame(rows, "n long, key long")
    totals_df = grouping.with_group_totals(
        df, ["key"], ["n"], sum=(F.sum, "n"), min=(F.min, "n")
    )
    groups = {key: [n for n, row_key in rows if row_key == key] for _, key in rows}
    assert collect_sorted_tuples(totals_df) == [
        (n, key, sum(groups[key]), min(groups[key])) for n, key in rows
    ]


def test_union_by_name_casts_conflicting_types_to_string(spark):
    first_df = spark.createDataFrame(
        [(1, 12345678.0, "x")], "n int, code double, only string"
    )
    second_df = spark.createDataFrame([("007", 2.5)], "code string, n double")
    union_df = reshape.union_by_name([first_df, second_df])
    assert collect_sorted_tuples(union_df) == [
        (1.0, "12345678.0", "x"),
        (2.5, "007", None),
    ]


def test_select_by_position_clips_out_of_bounds_range(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", "b", "c"])
    assert reshape.select_by_position(df, 1, 108).columns == ["b", "c"]


def test_cast_to_text_fills_nulls_with_placeholder(spark):
    df = spark.createDataFrame([(None, date(2022, 1, 3))], "n int, day date")
    assert collect_sorted_tuples(reshape.cast_to_text(df, ["n", "day"], "nan")) == [
        ("nan", "2022-01-03")
    ]


def test_group_sizes_drops_null_keys_by_default(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert collect_sorted_tuples(grouping.group_sizes(df, ["key"])) == [("a", 2)]
    with_nulls_df = grouping.group_sizes(df, ["key"], drop_null_keys=False)
    assert collect_sorted_tuples(with_nulls_df) == [(None, 1), ("a", 2)]


def test_running_totals_and_percentiles_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    rng = random.Random(2)
    sizes = {"big": 900, None: 40, "one": 1}
    values = {
        key: [rng.randrange(-99, 200) / 4 for _ in range(n)] for key, n in sizes.items()
    }
    counts = [(key, *item) for key in values for item in Counter(values[key]).items()]
    df = session.createDataFrame(counts, "key string, value double, n bigint")

    totals_df = ordering.running_totals(df, ["key"], ["value"], ["n"])
    assert totals_df.count() == len(counts)
    for row in totals_df.collect():
        assert row.n_before == sum(value < row.value for value in values[row.key])
        assert row.n_total == sizes[row.key]

    fractions = [0, 0.05, 0.5, 0.777, 1]
    percentiles_df = totals_df.groupBy("key").agg(
        *(ordering.percentile("value", "n", f) for f in fractions)
    )
    for key, *percentiles in percentiles_df.collect():
        assert percentiles == pytest.approx(list(np.quantile(values[key], fractions)))


def test_overlapping_intervals_are_not_double_counted(spark):
    rng = random.Random(3)
    starts = [(rng.randrange(5), rng.randrange(100)) for _ in range(80)]
    intervals = [
        (key, start, start + rng.choice([0, 1, 5, 30])) for key, start in starts
    ]
    covered_points = {
        (key, point) for key, start, end in intervals for point in range(start, end)
    }

    df = spark.createDataFrame(intervals, ["key", "start", "end"])
    lengths_df = (
        timelines.trim_overlaps(df, ["key"], "start", "end")
        .groupBy("key")
        .sum("length")
    )
    assert dict(collect_sorted_tuples(lengths_df)) == Counter(
        key for key, _ in covered_points
    )


def test_as_of_join_matches_across_period_boundaries(spark):
    rng = random.Random(4)
    versions = {
        (rng.randrange(3), rng.randrange(100)): rng.choice([None, n]) for n in range(20)
    }
    probes = [(key, time, "probe") for key in range(4) for time in range(100)]
    joined_rows = timelines.as_of_join(
        spark.createDataFrame(probes, "key int, time int, tag string"),
        spark.createDataFrame(
            [(*key_time, n) for key_time, n in versions.items()],
            "key int, time int, n int",
        ),
        "key",
        "time",
        period=floor(col("time") / 7),
    ).collect()

    assert sorted((row.key, row.time, row.tag) for row in joined_rows) == probes
    for row in joined_rows:
        candidates = [
            key_time
            for key_time in versions
            if key_time[0] == row.key and key_time[1] <= row.time
        ]
        assert row.version == ((versions[max(candidates)],) if candidates else None)


def test_stratified_sample_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(20_000).withColumn("stratum", lit("all"))

    def sample_ids(input_df, seed=0):
        return {
            row.id
            for row in stratified_sample(
                input_df, ["stratum"], "id", 20, seed
            ).collect()
        }

    sample = sample_ids(df)
    assert all(
        200 <= n <= 300 for n in Counter(row_id // 5000 for row_id in sample).values()
    )
    assert sample_ids(df.repartition(5).sortWithinPartitions(desc("id"))) == sample
    assert len(sample_ids(df, seed=1) & sample) < 100
