"""Near-duplicate detection with MinHash LSH, signature filtering and exact Jaccard verification.

The corpus is scanned twice and text is never shuffled. The first pass computes a signature for
every text and deduplicates identical shingle sets into one node. The second builds shingle sets
only for nodes that share a bucket with a matching signature. The pairs in a bucket are never
materialized. Each node is first compared with a single hub, which connects a duplicate cluster of
any size in linear time; `tiles` then compares nodes that share a bucket but are not yet connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shiftlens.llm.bloom import build_bloom_filter
from shiftlens.llm.minhash import MinHash
from shiftlens.llm.stars import find_connected_components
from shiftlens.llm.texts import iter_text_chunks, map_batches, map_texts, sanitize_text
from shiftlens.llm.tiles import (
    BLOCK_SHINGLES,
    Tile,
    compare_in_tiles,
    is_similar,
    find_tile_edges,
)
from shiftlens.llm.words import counts_to_offsets, shingle_sets
from shiftlens.operators.grouping import keep_first, sum_or_zero, with_group_totals
from shiftlens.operators.joins import lookup
from shiftlens.workspace import (
    materialize_as_table,
    materialize_parts,
    short_lived_shuffles,
)

# The digest is a 128-bit hash of a shingle set. Empty sets have a null digest and signature.
_SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {"digest": pa.binary(), "shingles": pa.list_(pa.int64())}
)

# Maximum bucket size for prefiltering, which collects a bucket's signatures into one row.
_SCREENED_NODES = 4096

# Shuffle budget for each prefilter wave: signatures per node, with a lower bound on the total.
_WAVE_SIGNATURES_PER_NODE = 2
_MIN_WAVE_SIGNATURES = 2**19


def find_near_duplicate_components(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, `n_shingles`, `component_id` and `kept`.

    Each connected component of the similarity graph is labeled with its smallest id, and rows with
    that id are flagged as kept. Every edge is verified on the full shingle sets, so there are no
    false positives, and the false negative rate is at most twice the scheme's miss rate. Bucket
    sizes are not capped.

    A text that is null or has no words forms its own component. Long texts are not truncated.
    Every input row produces an output row, including duplicates, and rows are never linked by id.
    A component's label is null only if all its ids are null. Empty input gives empty output, and
    other columns are ignored.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    with short_lived_shuffles(docs.sparkSession):
        sketches = materialize_as_table(_compute_sketches(texts, scheme))
        deduped = keep_first(
            sketches.where("n_shingles > 0"), ["digest"], [asc_nulls_last("id")]
        )
        nodes = materialize_as_table(
            deduped.withColumn("node", monotonically_increasing_id())
        )
        candidates = materialize_as_table(_find_candidates(nodes, scheme))
        sets = materialize_as_table(
            _build_candidate_shingle_sets(texts, candidates, scheme)
        )
        assignments = materialize_as_table(_join_hubs(candidates, sets, scheme))
        edges = _find_remaining_edges(assignments, sets, scheme, block_shingles).select(
            "src", "dst"
        )
    components = find_connected_components(
        edges.union(assignments.select("node", "group"))
    )

    group = coalesce("component", "node").alias("group")
    groups = nodes.join(components.hint("merge"), "node", "left").select(
        "digest", "id", group
    )
    labels = with_group_totals(groups, ["group"], ["digest"], first=(F.min, "id")).drop(
        "id"
    )
    component_id = coalesce("first", "id")
    return lookup(
        sketches, labels, ["digest"], spread_by=["row"], table_fits=False
    ).select(
        col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each row's `id`, surrogate key (`row`), fingerprint (`mark`) and sketch columns."""

    def sketch_chunk(chunk: pa.Array) -> dict:
        sets = list(shingle_sets(chunk, scheme.shingle_words))
        signatures = iter(
            scheme.signatures([shingles for shingles in sets if len(shingles)])
        )
        return {
            "n_shingles": list(map(len, sets)),
            "digest": list(map(_digest, sets)),
            "signature": [
                next(signatures).tobytes() if len(shingles) else None
                for shingles in sets
            ],
        }

    row_keys = monotonically_increasing_id().alias("row"), _row_fingerprint().alias(
        "mark"
    )
    sketches = texts.select(
        "id", *row_keys, map_texts(sketch_chunk, "text", _SKETCH_SCHEMA).alias("sketch")
    )
    return sketches.select("id", "row", "mark", "sketch.*")


def _find_candidates(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the nodes that share buckets, with their bucket `keys`, `hub` and `family`.

    A node's weight is the total size of its buckets. A bucket's leader is its highest-weight node,
    which among edited copies is the one closest to the original. `hub` is the most frequent leader
    of a node's buckets, and `family` is the leader with the highest weight.
    """
    memberships = _prefilter_buckets(nodes, scheme)
    with_sizes = with_group_totals(
        memberships, ["bucket"], ["node"], size=(F.sum, lit(1))
    )
    weight = F.sum("size").over(Window.partitionBy("node")).alias("weight")
    weighted = with_sizes.where("size > 1").select("node", "bucket", weight)
    return (
        with_group_totals(
            weighted, ["bucket"], ["node"], leader=(F.max, struct("weight", "node"))
        )
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("keys"),
            mode("leader.node", deterministic=True).alias("hub"),
            F.max("leader")["node"].alias("family"),
        )
        .join(nodes.drop("id", "row").hint("merge"), "node")
    )


def _prefilter_buckets(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the (`node`, `bucket`) rows whose signature may match another in the bucket.

    Texts that only share a passage collide in more buckets as the corpus grows. These false
    positives are dropped here, before any shingle set is built. Bands are processed in waves, and
    each wave releases its shuffle files. Buckets too large to collect into one row pass through
    unfiltered to the hub and tile comparisons.
    """
    shared_buckets = materialize_as_table(_find_shared_buckets(nodes, scheme))
    size_conditions = col("size") <= _SCREENED_NODES, col("size") > _SCREENED_NODES
    small_bloom, large_bloom = (
        build_bloom_filter(shared_buckets.where(cond), col("bucket"))
        for cond in size_conditions
    )
    size_totals = (sum_or_zero(when(cond, col("size"))) for cond in size_conditions)
    small_row_count, large_row_count = shared_buckets.agg(*size_totals).first()
    signatures_per_wave = max(
        _WAVE_SIGNATURES_PER_NODE * nodes.count(), _MIN_WAVE_SIGNATURES
    )
    n_waves = max(math.ceil(small_row_count / signatures_per_wave), 1)

    def is_small(buckets: np.ndarray) -> np.ndarray:
        return small_bloom.passes(buckets) & ~large_bloom.passes(buckets)

    def filter_wave(wave: int) -> DataFrame:
        bands = F.filter(scheme.bands(), lambda band: band % n_waves == wave)
        return _with_partners(_assign_buckets(nodes, scheme, bands, is_small), scheme)

    unfiltered = _assign_buckets(
        nodes, scheme, scheme.bands(), large_bloom.passes
    ).drop("signature")
    filtered = materialize_parts(
        nodes.sparkSession, map(filter_wave, range(n_waves)), unfiltered.schema
    )
    return filtered.union(unfiltered) if large_row_count else filtered


def _assign_buckets(
    nodes: DataFrame,
    scheme: MinHash,
    bands: Column,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return a (`node`, `signature`, `bucket`) row per band whose bucket satisfies `predicate`.

    Spark buffers input rows until the Python worker returns their results, spilling to disk if
    needed. With results this small it buffers a whole partition, so each node is filtered as a
    single row and exploded afterwards.
    """

    def filter_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _filter_list_values(
                batch, batch.flatten(), predicate(batch.flatten().to_numpy())
            )

    buckets = transform(bands, lambda band: scheme.bucket("signature", band))
    matching_buckets = map_batches(filter_buckets, buckets, pa.list_(pa.int64())).alias(
        "passed"
    )
    with_buckets = nodes.select("node", "signature", matching_buckets)
    return with_buckets.select("node", "signature", explode("passed").alias("bucket"))


def _find_shared_buckets(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each multi-node `bucket` and its `size`, deduplicating buckets with the same nodes."""
    aggregates = {
        "size": count("*"),
        "lowest": F.min("node"),
        "checksum": bit_xor(xxhash64("node")),
    }
    banded = nodes.withColumn("band", explode(scheme.bands()))
    memberships = banded.select(
        "node", scheme.bucket("signature", col("band")).alias("bucket")
    )
    # Nearly all buckets have one node, so map-side aggregation would only widen the shuffled rows.
    repartitioned = memberships.repartition("bucket")
    buckets = repartitioned.groupBy("bucket").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    deduped = (
        buckets.where("size > 1")
        .groupBy(*aggregates)
        .agg(F.min("bucket").alias("bucket"))
    )
    return deduped.select("bucket", "size")


def _with_partners(held: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the (`node`, `bucket`) rows whose `signature` matches another in the same bucket."""
    n_hashes = scheme.hashes
    min_agreement = scheme.min_agreement

    def filter_matched_nodes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buckets in batches:
            members = buckets.flatten()
            offsets = counts_to_offsets(buckets.value_lengths().to_numpy())
            packed = b"".join(members.field("signature").to_pylist())
            bucket_signatures = np.split(
                np.frombuffer(packed, np.uint8).reshape(-1, n_hashes), offsets[1:-1]
            )
            has_match = np.concatenate(
                [
                    _has_matching_signature(rows, min_agreement)
                    for rows in bucket_signatures
                ]
            )
            yield _filter_list_values(buckets, members.field("node"), has_match)

    members = collect_list(struct("node", "signature")).alias("members")
    nodes = map_batches(
        filter_matched_nodes, col("members"), pa.list_(pa.int64())
    ).alias("nodes")
    filtered = held.groupBy("bucket").agg(members).select(nodes, "bucket")
    return filtered.select(explode("nodes").alias("node"), "bucket")


def _has_matching_signature(signatures: np.ndarray, min_agreement: int) -> np.ndarray:
    """Return a mask of signatures that match another. Already matched ones skip their own scan."""
    has_match = np.zeros(len(signatures), bool)
    for i, signature in enumerate(signatures):
        if not has_match[i]:
            matches = (signatures == signature).sum(
                axis=1, dtype=np.int32
            ) >= min_agreement
            if np.count_nonzero(matches) > 1:
                has_match |= matches
    return has_match


def _filter_list_values(
    lists: pa.Array, values: pa.Array, kept: np.ndarray
) -> pa.Array:
    """Filter `values` by the `kept` mask and regroup them by list.

    `values` and `kept` must be aligned with the flattened elements of `lists`.
    """
    offsets = counts_to_offsets(kept)[
        counts_to_offsets(lists.value_lengths().to_numpy())
    ]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.filter(kept))


def _build_candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return each candidate's `node`, `signature` and `shingles` without re-tokenizing other texts.

    A single UDF probes the Bloom filter and builds the sets. Separate UDFs would give every task a
    second Python worker, which stays in executor memory after the job.
    """
    candidate_bloom = build_bloom_filter(candidates, col("mark"))

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_texts = (
            batch["text"].filter(candidate_bloom.passes(batch["mark"].to_numpy()))
            for batch in batches
        )
        for chunk in iter_text_chunks(candidate_texts):
            sets = list(shingle_sets(chunk, scheme.shingle_words))
            columns = [
                list(map(_digest, sets)),
                [shingles.view(np.int64) for shingles in sets],
            ]
            yield pa.record_batch(columns, schema=_SHINGLE_SET_SCHEMA)
        pa.default_memory_pool().release_unused()

    fingerprinted = texts.select(
        _row_fingerprint().alias("mark"), sanitize_text("text").alias("text")
    )
    shingled = fingerprinted.mapInArrow(
        build_sets, from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )
    signatures = candidates.select("digest", "node", "signature").hint("merge")
    return (
        keep_first(shingled, ["digest"], ["digest"])
        .join(signatures, "digest")
        .drop("digest")
    )


def _join_hubs(candidates: DataFrame, sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Set each candidate's `group` to its hub if signatures and sets both match, else to itself."""
    hub_sets = sets.select("node", "signature", "shingles").toDF(
        "hub", "hub_signature", "theirs"
    )
    hub_pairs = candidates.where("node != hub").select("node", "hub")
    hub_pairs = hub_pairs.join(sets.hint("merge"), "node")
    intersection_size = size(array_intersect("shingles", "theirs")).cast("long")
    set_sizes = (size(name).cast("long") for name in ("shingles", "theirs"))
    verified = (
        lookup(
            hub_pairs, hub_sets, ["hub"], "inner", spread_by=["node"], table_fits=False
        )
        .where(scheme.agree("signature", "hub_signature"))
        .where(is_similar(intersection_size, *set_sizes, scheme.percent))
        .select("node", col("hub").alias("group"))
    )
    return candidates.join(verified.hint("merge"), "node", "left").select(
        "node", "keys", "n_shingles", "family", coalesce("group", "node").alias("group")
    )


def _find_remaining_edges(
    assignments: DataFrame, sets: DataFrame, scheme: MinHash, block_shingles: int
) -> DataFrame:
    """Find enough edges to connect all similar nodes that share a bucket but not yet a group."""
    verify = partial(
        _verify_tile,
        percent=scheme.percent,
        band_length=scheme.band_length,
        min_agreement=scheme.min_agreement,
    )
    return compare_in_tiles(assignments, sets, scheme.percent, block_shingles, verify)


def _verify_tile(
    tile: Tile, percent: int, band_length: int, min_agreement: int
) -> Iterator[tuple]:
    packed = b"".join(tile.members.field("signature").to_pylist())
    signatures = np.frombuffer(packed, np.uint8).reshape(len(tile.members), -1)
    n_bands = signatures.shape[1] // band_length

    def prefilter_pairs(index: int, other_indices: np.ndarray) -> np.ndarray:
        matches = signatures[other_indices] == signatures[index]
        is_candidate = matches.sum(axis=1) >= min_agreement
        by_band = matches[is_candidate, : n_bands * band_length].reshape(
            -1, n_bands, band_length
        )
        is_candidate[is_candidate] = by_band.all(axis=2).any(axis=1)
        return is_candidate

    return find_tile_edges(tile, percent, prefilter_pairs)


def _row_fingerprint() -> Column:
    return xxhash64("id", "text")


def _digest(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles) if len(shingles) else None
