"""Tests that shards contain every row exactly once, in a reproducible random order."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.errors import AnalysisException

from shiftlens.llm.queries import read_corpus_table, run_shuffled_shards
from shiftlens.llm.sharding import fisher_yates, write_shards
from tests.llm.corpus import assert_columns_untouched, documents
from tests.support.compare import collect_sorted_tuples


def collect_ordered_ids(sharded_df) -> list[int]:
    return [
        row.doc_id
        for row in sharded_df.orderBy("shard", "slot").select("record.*").collect()
    ]


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert (
        len(counts) == 24 and 400 < min(counts.values()) and max(counts.values()) < 600
    )
    assert (fisher_yates(0, rng), fisher_yates(1, rng)) == ([], [0])


def test_sample_shards_match_reference_two_pass_shuffle(spark, sample_dir):
    def hash_row(row) -> int:
        state = 42
        for data in (bytes(4), row.doc_id.to_bytes(8, "little"), row.text.encode()):
            state = xxhash.xxh64_intdigest(data, state)
        return state - (state >> 63 << 64)

    rows, shuffled = read_corpus_table(spark, sample_dir, "documents").collect(), []
    rows.sort(key=lambda row: (hash_row(row) % 1024, hash_row(row)))
    for bucket, bucket_rows in groupby(rows, lambda row: hash_row(row) % 1024):
        bucket_rows = list(bucket_rows)
        positions = fisher_yates(len(bucket_rows), np.random.default_rng([0, bucket]))
        shuffled += [row for _, row in sorted(zip(positions, bucket_rows))]
    expected = [
        (
            row.doc_id,
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
            shard,
            slot,
        )
        for shard, shard_rows in groupby(
            enumerate(shuffled), lambda pair: pair[0] * 16 // len(rows)
        )
        for slot, (_, row) in enumerate(shard_rows)
    ]
    actual = run_shuffled_shards(spark, sample_dir)
    assert collect_sorted_tuples(
        actual, "doc_id", "size", "text_crc32", "shard", "slot"
    ) == sorted(expected)


@pytest.mark.parametrize("shards", [7, 2000])
def test_edge_case_rows_fill_balanced_shards_without_gaps(spark, tmp_path, shards):
    rows = [(n, f"text {n}") for n in range(40)]
    rows += [(None, None), (None, ""), (50, "x" * 3_000_000), *[(1, "copy")] * 20]
    docs = documents(spark, rows)
    sharded_df = write_shards(docs, str(tmp_path / "out"), shards)

    records = assert_columns_untouched(sharded_df.select("record.*"), docs)
    assert Counter((row.doc_id, row.text) for row in records) == Counter(rows)
    positions = sharded_df.select("shard", "slot").collect()
    sizes = np.bincount([position.shard for position in positions], minlength=shards)
    assert len(sizes) == shards and np.ptp(sizes) <= 1
    assert sorted(positions) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_order_is_random_and_depends_on_seed_not_partitioning(spark, tmp_path):
    docs = documents(spark, ((n, "same") for n in range(5000)))
    baseline = collect_ordered_ids(write_shards(docs, str(tmp_path / "a"), 4))
    repartitioned = collect_ordered_ids(
        write_shards(docs.repartition(5), str(tmp_path / "b"), 3)
    )
    reseeded = collect_ordered_ids(write_shards(docs, str(tmp_path / "c"), 4, seed=-1))
    assert baseline == repartitioned and sorted(baseline) == list(range(5000))
    correlations = np.corrcoef([range(5000), baseline, reseeded, np.roll(baseline, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.06


def test_duplicate_rows_are_distributed_across_shards_deterministically(
    spark, tmp_path, no_broadcast
):
    docs = documents(spark, ((n if n % 2 else None, "same") for n in range(4000)))
    baseline = collect_ordered_ids(write_shards(docs, str(tmp_path / "a"), 4))
    assert baseline == collect_ordered_ids(
        write_shards(docs.repartition(5), str(tmp_path / "b"), 4)
    )
    assert Counter(baseline) == Counter(row.doc_id for row in docs.collect())
    duplicates_per_shard = np.equal(baseline, None).reshape(4, -1).sum(axis=1)
    assert 430 < duplicates_per_shard.min() and duplicates_per_shard.max() < 570


def test_write_shards_handles_empty_input_and_rejects_existing_path(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "out"), 4).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(documents(spark, []), str(tmp_path / "out"), 4)
