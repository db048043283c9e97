"""All-pairs comparison of any number of sets that share a key, without materializing the pairs.

Sets are packed into bounded-size blocks, and each task compares a tile: a pair of blocks that share
a key. Two pruning rules reduce the number of tiles. First, sets in the same `group` are already
connected and are not compared. Second, when many groups share a key (e.g. pages generated from one
template), groups with too many unique shingles are labelled `aloof`: no two of them can be similar.

Each tile needs its own copy of a block. Large numbers of tiles are processed in waves (sequential
batches), so disk usage scales with the size of the sets rather than the number of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shiftlens.llm.texts import limit_arrow_batches
from shiftlens.llm.words import factorize, counts_to_offsets, positions_in_runs
from shiftlens.operators.grouping import sum_or_zero, with_group_totals
from shiftlens.operators.joins import hot_keys, lookup, explode_salts, with_salt
from shiftlens.workspace import (
    materialize_as_table,
    materialize_parts,
    short_lived_shuffles,
)

# Target number of shingles per block. A fixed per-set overhead bounds the number of sets per block.
BLOCK_SHINGLES = 2**17
_SET_OVERHEAD = 256

# Up to this many sets per key, comparing all pairs is cheaper than counting shared shingles.
_HOT_KEY_THRESHOLD = 128

# Each wave shuffles this multiple of the total block weight, or the minimum number of full blocks
# if that is larger.
_WAVE_REPLICATION_FACTOR = 2
_MIN_WAVE_BLOCKS = 512

EDGE_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64(), "jaccard": pa.float64()})

# Given a tile member's index and an array of candidate indices, selects the candidates to compare.
CandidateFilter = Callable[[int, np.ndarray], np.ndarray]


class Tile(NamedTuple):
    """A block pair: the first `left_count` members are the left block, any others the right."""

    members: pa.StructArray
    left_count: int


def is_similar(overlap, size, other_size, percent: int):
    """Return whether the Jaccard similarity is at least `percent`. Accepts arrays or columns."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def set_weight() -> Column:
    """Return a set's contribution to block size: `n_shingles` plus a fixed overhead."""
    return col("n_shingles") + _SET_OVERHEAD


def plan_waves(
    keyed_nodes: DataFrame,
    sets: DataFrame,
    percent: int,
    block_shingles: int = BLOCK_SHINGLES,
) -> list[DataFrame]:
    """Plan waves of tiles covering all potentially similar cross-group node pairs that share a key.

    `keyed_nodes` has columns `node`, `keys`, `n_shingles`, `group` and `family`. Nodes in the same
    family should share most of their keys, and are packed together. Each tile member has its group
    and all columns of `sets`, which must include `node` and `shingles`. Each tile belongs to exactly
    one wave. Returns an empty list if there is nothing to compare.
    """
    node_data = keyed_nodes.withColumn("key", explode("keys")).drop("keys")
    key_aggs = {
        "low": (F.min, "group"),
        "high": (F.max, "group"),
        "holders": (F.sum, lit(1)),
    }
    nodes = materialize_as_table(
        with_group_totals(node_data, ["key"], ["node"], **key_aggs)
        .where("low < high")
        .groupBy("node", "n_shingles", "group", "family")
        .agg(collect_list("key").alias("keys"), F.max("holders").alias("holders"))
    )
    max_nodes_per_key = nodes.agg(F.max("holders")).first()[0]
    if max_nodes_per_key is None:
        return []
    node_stats = (
        _with_shared_shingle_counts(nodes, sets)
        if max_nodes_per_key > _HOT_KEY_THRESHOLD
        else nodes
    )
    nodes = materialize_as_table(_assign_blocks(node_stats, percent, block_shingles))
    members = sets.join(nodes.select("node", "group", "block").hint("merge"), "node")
    members = members.select("block", "group", *sets.columns)
    block_pairs = materialize_as_table(_find_block_pairs(nodes))
    node_data = nodes.agg(sum_or_zero(set_weight())).scalar()
    wave_capacity = greatest(
        _WAVE_REPLICATION_FACTOR * node_data, lit(_MIN_WAVE_BLOCKS * block_shingles)
    )
    num_waves = math.ceil(
        block_pairs.agg(sum_or_zero("left.weight") / wave_capacity).first()[0]
    )
    if num_waves <= 1:
        return [_build_tiles(block_pairs, members)]
    members, wave_id = materialize_as_table(members), pmod(
        xxhash64("left", "right"), lit(num_waves)
    )
    return [
        _build_tiles(block_pairs.where(wave_id == i), members) for i in range(num_waves)
    ]


def plan_tiles(
    keyed_nodes: DataFrame,
    sets: DataFrame,
    percent: int,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame | None:
    """Return the union of all tiles from `plan_waves`, or None if there is nothing to compare."""
    waves = plan_waves(keyed_nodes, sets, percent, block_shingles)
    return reduce(DataFrame.union, waves) if waves else None


def compare_in_tiles(
    keyed_nodes: DataFrame,
    sets: DataFrame,
    percent: int,
    block_shingles: int,
    compare: Callable[[Tile], Iterator[tuple]],
    arrow_schema: pa.Schema = EDGE_SCHEMA,
) -> DataFrame:
    """Run `compare` on each tile from `plan_waves` and materialize the results.

    `compare` yields tuples of column arrays matching `arrow_schema`.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, left_count in zip(
                batch["members"], batch["left_count"].to_pylist()
            ):
                if results := list(compare(Tile(members.values, left_count))):
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*results))), schema=arrow_schema
                    )

    spark = sets.sparkSession
    spark_schema = from_arrow_schema(arrow_schema)
    waves = plan_waves(keyed_nodes, sets, percent, block_shingles)
    if not waves:
        return spark.createDataFrame([], spark_schema).limit(0)
    limit_arrow_batches(spark)
    results = (tiles.mapInArrow(compare_batches, spark_schema) for tiles in waves)
    with short_lived_shuffles(spark):
        return materialize_parts(spark, results, spark_schema)


def find_tile_edges(
    tile: Tile,
    percent: int,
    candidate_filter: CandidateFilter,
    every_link: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield edges between similar members of different groups that pass `candidate_filter`.

    Edges are column arrays matching `EDGE_SCHEMA`. Unless `every_link` is set, only the edges needed
    to connect the tile's similar members are yielded.
    """
    members, left_count = tile
    nodes = members.field("node").to_numpy()
    groups = members.field("group").to_numpy().copy()
    shingle_index = HashSetIndex(members.field("shingles"))
    for i in range(left_count):
        candidates = np.arange(
            left_count if left_count < len(nodes) else i + 1, len(nodes)
        )
        candidates = candidates[groups[candidates] != groups[i]]
        candidates = candidates[candidate_filter(i, candidates)]
        overlaps = shingle_index.overlaps(i, candidates)
        size = shingle_index.sizes[i]
        candidate_sizes = shingle_index.sizes[candidates]
        matches = np.flatnonzero(is_similar(overlaps, size, candidate_sizes, percent))
        if not len(matches):
            continue
        if not every_link:
            matched_groups, first_indices = np.unique(
                groups[candidates[matches]], return_index=True
            )
            groups[np.isin(groups, matched_groups)] = groups[i]
            matches = matches[first_indices]
        jaccard = overlaps / (size + candidate_sizes - overlaps)
        yield np.full(len(matches), nodes[i]), nodes[candidates[matches]], jaccard[
            matches
        ]


class HashSetIndex:
    """An index of non-empty hash sets for vectorized one-to-many intersection."""

    def __init__(self, hash_sets: pa.ListArray):
        self.sizes = hash_sets.value_lengths().to_numpy().astype(np.int64)
        self._starts = counts_to_offsets(self.sizes)
        self._codes = factorize(hash_sets.flatten().to_numpy())
        self._marked = np.zeros(len(self._codes), bool)

    def overlaps(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at `index` with each set in `candidates`."""
        query_codes = self._codes[self._starts[index] : self._starts[index + 1]]
        sizes = self.sizes[candidates]
        candidate_codes = self._codes[
            np.repeat(self._starts[candidates], sizes) + positions_in_runs(sizes)
        ]
        self._marked[query_codes] = True
        is_shared = self._marked[candidate_codes]
        self._marked[query_codes] = False
        return np.add.reduceat(is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64)


def _build_tiles(block_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Group `members` by block and join each block pair to the members of both blocks."""
    member = struct(*members.drop("block").columns)
    tiles = block_pairs
    blocks = members.groupBy("block").agg(collect_list(member))
    for side, other_side in (("left", "right"), ("right", "left")):
        hot_blocks = hot_keys(block_pairs, [side])
        salted_blocks = explode_salts(
            blocks.toDF(side, f"{side}_members"), hot_blocks, [side]
        ).hint("merge")
        tiles = with_salt(tiles, hot_blocks, [side], [other_side]).join(
            salted_blocks, [side, "_salt"]
        )
    is_self_pair = col("left") == col("right")
    all_members = concat("left_members", "right_members")
    return tiles.select(
        when(is_self_pair, col("left_members")).otherwise(all_members).alias("members"),
        F.size("left_members").alias("left_count"),
    )


def _with_shared_shingle_counts(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Append one row per `group` with the number of distinct shingles `shared` with other groups.

    Only nodes with a hot key are counted, so only those can be labelled `aloof`.
    """
    hot_nodes = nodes.where(col("holders") > _HOT_KEY_THRESHOLD).select("node", "group")
    members = sets.join(hot_nodes.hint("merge"), "node")
    group_shingles = members.select(
        "group", explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), count("*").alias("n")
    )
    deltas = group_shingles.select("group", lit(1)).union(
        shingle_counts.where("n = 1").select("group", lit(-1))
    )
    shared_counts = (
        deltas.toDF("group", "vote").groupBy("group").agg(F.sum("vote").alias("shared"))
    )
    return nodes.unionByName(shared_counts, allowMissingColumns=True)


def _assign_blocks(nodes: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Assign each node a `block` and an optional `party`, whose nodes need no mutual comparison.

    All `aloof` groups share one party, and any other group larger than a quarter of a block gets its
    own. Nodes with the same party and family, whose combined weight is `total`, are split into
    blocks. Block ids sort by weight first, so the smaller block of a pair is the one replicated.
    """
    with_group_stats = with_group_totals(
        nodes,
        ["group"],
        ["node"],
        weight=(F.sum, set_weight()),
        smallest=(F.min, "n_shingles"),
        family=(F.min, "family"),
        shared=(F.max, "shared" if "shared" in nodes.columns else "n_shingles"),
    )
    # The smaller set in a similar pair must share enough shingles to match a set of its own size.
    can_be_smaller_match = is_similar(
        col("shared"), col("smallest"), col("smallest"), percent
    )
    has_low_overlap = (col("holders") > _HOT_KEY_THRESHOLD) & ~can_be_smaller_match
    is_large = 4 * col("weight") > block_shingles
    party = when(has_low_overlap, "aloof").when(is_large, col("group").cast("string"))
    labelled_nodes = with_group_stats.where(col("node").isNotNull()).withColumn(
        "party", party
    )
    num_blocks = ceil(col("total") / block_shingles)
    block_hash = xxhash64("party", "family", pmod(xxhash64("node"), num_blocks))
    block_id = struct(
        floor(col("total") / num_blocks).alias("weight"), block_hash.alias("name")
    )
    weighted_nodes = with_group_totals(
        labelled_nodes, ["party", "family"], ["node"], total=(F.sum, set_weight())
    )
    output_columns = "node", "n_shingles", "group", "keys", "party", "total"
    return weighted_nodes.select(*output_columns, block_id.alias("block"))


def _find_block_pairs(nodes: DataFrame) -> DataFrame:
    """Return the (`left`, `right`) block pairs that still need comparing, including self-pairs.

    Each key's largest party by weight appears on only one side of the join, so its blocks are never
    paired with each other.
    """
    key_blocks = nodes.select(explode("keys").alias("key"), "party", "total", "block")
    counts = key_blocks.groupBy(*key_blocks.columns).count()
    largest_party_agg = F.max, when(col("party").isNotNull(), struct("total", "party"))
    block_stats = materialize_as_table(
        with_group_totals(counts, ["key"], ["block"], heaviest=largest_party_agg)
    )
    without_largest_party = block_stats.where(
        col("party").isNull() | (col("party") != col("heaviest.party"))
    )
    other_blocks = without_largest_party.select("key", "party", "block").toDF(
        "key", "other_party", "other"
    )
    return (
        lookup(block_stats, other_blocks, ["key"], "inner", spread_by=["block"])
        .where(coalesce(col("party") != col("other_party"), lit(True)))
        .where((col("block") != col("other")) | (col("count") > 1))
        .select(least("block", "other"), greatest("block", "other"))
        .toDF("left", "right")
        .distinct()
    )
