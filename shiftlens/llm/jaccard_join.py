"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

Texts that share a PartEnum signature are candidates, which are verified against their shingle sets.
Candidate pairs are never materialized; they are compared block by block (see `tiles`). For
grouping, each text is first compared with a single hub. Texts that match the same hub need no
pairwise comparison, regardless of how many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shiftlens.llm.bloom import build_bloom_filter, might_contain
from shiftlens.llm.partenum import PartEnum, build_signature_sets
from shiftlens.llm.stars import find_connected_components
from shiftlens.llm.texts import WORD_PATTERN, text_key, sanitize_text
from shiftlens.llm.tiles import (
    BLOCK_SHINGLES,
    EDGE_SCHEMA,
    HashSetIndex,
    Tile,
    compare_in_tiles,
    is_similar,
    set_weight,
    find_tile_edges,
)
from shiftlens.operators.grouping import keep_first, with_group_totals
from shiftlens.operators.joins import lookup
from shiftlens.workspace import materialize_as_table, short_lived_shuffles

# Reassign hubs again only if the previous round matched at least this fraction of unmatched texts.
_MIN_BENEFIT_RATIO = 0.2

_HUB_GROUP_KEYS = ["hub", "joined"]
_LINK_COUNTS_SCHEMA = pa.schema({"node": pa.int64(), "links": pa.int64()})


def find_near_duplicate_groups(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `group_size` of each row.

    A group is a connected component of the similarity graph, and `component_id` is its smallest id.
    Texts that are null or have no words form singleton groups. Long texts are not truncated. Every
    input row, including duplicates, produces an output row, and rows are never matched by id.
    `component_id` is null only if all ids in the group are null. Empty input produces empty output,
    and other columns are ignored.
    """
    keyed_ids = _materialize_keyed_ids(docs, id_column, text_column)
    groups = _group_similar_texts(
        keyed_ids,
        _materialize_shingle_sets(docs, text_column, scheme),
        scheme,
        block_shingles,
    )
    has_words = col("n_shingles") > 0
    return lookup(
        keyed_ids, groups, ["key"], spread_by=["id"], table_fits=False
    ).select(
        col("id").alias(id_column),
        "n_shingles",
        when(has_words, col("first.id")).otherwise(col("id")).alias("component_id"),
        when(has_words, col("group_size")).otherwise(1).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and a content hash breaks ties.
    Rows that a size-bounded Bloom filter identifies as singletons bypass the shuffle.
    """
    keyed_ids = _materialize_keyed_ids(docs, id_column, text_column)
    groups = _group_similar_texts(
        keyed_ids,
        _materialize_shingle_sets(docs, text_column, scheme),
        scheme,
        BLOCK_SHINGLES,
    )
    is_chosen = (col("key") == col("first.key")).alias("is_chosen")
    duplicate_keys = materialize_as_table(
        groups.filter("group_size > 1").select("key", is_chosen)
    )
    key = text_key(text_column)
    may_be_duplicate = might_contain(
        build_bloom_filter(duplicate_keys, xxhash64("key")), xxhash64(key)
    )
    may_be_duplicate &= sanitize_text(text_column).rlike(WORD_PATTERN)
    candidates = docs.filter(may_be_duplicate).select(
        struct("*").alias("row"),
        key.alias("key"),
        col(id_column).alias("id"),
        xxhash64(struct("*").cast("string")).alias("content"),
    )
    one_per_text = keep_first(candidates, ["key"], [asc_nulls_last("id"), "content"])
    deduplicated = one_per_text.join(
        duplicate_keys.filter("NOT is_chosen").hint("merge"), "key", "anti"
    )
    return deduplicated.select("row.*").union(docs.filter(~may_be_duplicate))


def find_similar_pairs(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each similar pair of distinct texts once, as `left_id`, `right_id` and `jaccard`.

    Exact duplicates are represented by their smallest id. The number of pairs can be quadratic in
    the size of a near-duplicate group; `find_near_duplicate_groups` avoids that cost.
    """
    shingle_sets = _materialize_shingle_sets(docs, text_column, scheme)
    assignments = _assign_hubs(shingle_sets).withColumn("joined", lit(False))
    edges = _compare(
        shingle_sets,
        assignments,
        scheme,
        block_shingles,
        partial(_find_tile_edges, every_link=True),
    )
    min_ids = docs.groupBy(text_key(text_column).alias("key")).agg(
        F.min(id_column).alias("id")
    )
    id_mapping = materialize_as_table(
        min_ids.join(shingle_sets, "key").select("node", "id")
    )
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        endpoint_ids = id_mapping.toDF(endpoint, f"{endpoint}_id")
        edges = lookup(
            materialize_as_table(edges),
            endpoint_ids,
            [endpoint],
            spread_by=[other_endpoint],
        )
    ids = array_sort(array("src_id", "dst_id"))
    return edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")


def count_similar_documents(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's id and `n_links`, the number of other rows similar to it.

    Exact duplicates are compared once, but every occurrence is counted. Edge counts are aggregated
    within each task, so no pairs are shuffled or stored, although all candidates are compared, as
    in `find_similar_pairs`. Texts that are null or have no words get a count of 0. Duplicate rows
    and rows with null ids each produce an output row. Empty input produces empty output, and other
    columns are ignored.
    """
    keyed_ids = _materialize_keyed_ids(docs, id_column, text_column)
    copy_counts = materialize_as_table(
        keyed_ids.groupBy("key").agg(count("*").alias("copies"))
    )
    shingle_sets = _materialize_shingle_sets(docs, text_column, scheme)
    texts = shingle_sets.join(copy_counts, "key")
    assignments = _assign_hubs(shingle_sets).withColumn("joined", lit(False))
    partial_counts = _compare(
        texts,
        assignments,
        scheme,
        block_shingles,
        _count_tile_edges,
        _LINK_COUNTS_SCHEMA,
    )
    totals = partial_counts.groupBy("node").agg(F.sum("links").alias("links"))
    exact_duplicate_count = when(col("n_shingles") > 0, col("copies") - 1).otherwise(0)
    counts = materialize_as_table(
        texts.join(totals, "node", "left").select(
            "key", (exact_duplicate_count + zeroifnull("links")).alias("n_links")
        )
    )
    ids_with_counts = lookup(
        keyed_ids, counts, ["key"], spread_by=["id"], table_fits=False
    )
    return ids_with_counts.select(col("id").alias(id_column), "n_links")


def cluster_by_hub(
    shingle_sets: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Assign a `hub` to each `node` from `build_signature_sets` that shares a signature.

    `joined` indicates whether the node is similar to its hub. Near duplicates can be assigned to a
    hub just below the similarity threshold, so unmatched groups larger than a block are reassigned
    to hubs chosen from their own nodes until that stops yielding enough matches.
    """
    assignments = _join_hubs(shingle_sets, _assign_hubs(shingle_sets), scheme)
    prev_unmatched_count = math.inf
    while True:
        oversized_groups = _build_hub_groups(assignments).filter(
            ~col("joined") & (col("total") > block_shingles)
        )
        unmatched_count = oversized_groups.agg(F.sum("nodes")).first()[0]
        if not unmatched_count or unmatched_count > prev_unmatched_count * (
            1 - _MIN_BENEFIT_RATIO
        ):
            return assignments
        unmatched = lookup(
            assignments, oversized_groups, _HUB_GROUP_KEYS, "semi", spread_by=["node"]
        )
        reassigned = _join_hubs(
            shingle_sets,
            _assign_hubs(shingle_sets.join(unmatched, "node", "semi")),
            scheme,
        ).filter("joined")
        assignments = materialize_as_table(
            assignments.join(reassigned, "node", "anti").unionByName(reassigned)
        )
        prev_unmatched_count = unmatched_count


def _materialize_keyed_ids(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    keyed_ids = docs.select(
        col(id_column).alias("id"), text_key(text_column).alias("key")
    )
    return materialize_as_table(keyed_ids)


def _materialize_shingle_sets(
    docs: DataFrame, text_column: str, scheme: PartEnum
) -> DataFrame:
    with short_lived_shuffles(docs.sparkSession):
        return materialize_as_table(build_signature_sets(docs, text_column, scheme))


def _filter_candidates(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.filter(col("signatures").isNotNull()).drop("key", "n_shingles")


def _group_similar_texts(
    keyed_ids: DataFrame, shingle_sets: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Return `n_shingles`, `group_size` and the group's `first` row (id and key) per text `key`."""
    assignments = cluster_by_hub(shingle_sets, scheme, block_shingles)
    cross_group_edges = _compare(
        shingle_sets, assignments, scheme, block_shingles, _find_tile_edges
    ).select("src", "dst")
    components = find_connected_components(
        cross_group_edges.union(assignments.filter("joined").select("node", "hub"))
    )
    texts = (
        keyed_ids.groupBy("key")
        .agg(F.min("id").alias("id"), count("*").alias("rows"))
        .join(shingle_sets.select("key", "node", "n_shingles"), "key")
        .join(components, "node", "left")
        .select(
            "key",
            "id",
            "rows",
            "n_shingles",
            coalesce("component", "node").alias("group"),
        )
    )
    first_row_agg = F.min, struct(isnull("id").alias("unnamed"), "id", "key")
    groups = with_group_totals(
        texts, ["group"], ["key"], first=first_row_agg, group_size=(F.sum, "rows")
    )
    return groups.drop("id")


def _assign_hubs(shingle_sets: DataFrame) -> DataFrame:
    """For each `node` with shared signatures, set `hub` to the smallest node having any of them."""
    node_signatures = shingle_sets.select(
        "node", "n_shingles", explode("signatures").alias("signature")
    )
    aggregations = {"hub": (F.min, "node"), "holders": (F.sum, lit(1))}
    candidate_hubs = with_group_totals(
        node_signatures, ["signature"], ["node"], **aggregations
    ).filter("holders > 1")
    return materialize_as_table(
        candidate_hubs.groupBy("node", "n_shingles").agg(F.min("hub").alias("hub"))
    )


def _join_hubs(shingle_sets: DataFrame, hubs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Add a `joined` column indicating whether each node is similar to its hub."""
    shingles = _filter_candidates(shingle_sets).select("node", "shingles")
    node_hub_pairs = lookup(
        hubs.join(shingles, "node"),
        shingles.toDF("hub", "hub_shingles"),
        ["hub"],
        spread_by=["node"],
        table_fits=False,
    )
    intersection_size = size(array_intersect("shingles", "hub_shingles")).cast("long")
    matches_hub = is_similar(
        intersection_size, col("n_shingles"), size("hub_shingles"), scheme.percent
    )
    return materialize_as_table(
        node_hub_pairs.select(*hubs.columns, matches_hub.alias("joined"))
    )


def _build_hub_groups(assignments: DataFrame) -> DataFrame:
    """Compute the node count and total set weight per hub, split by `joined`."""
    size_aggs = count("*").alias("nodes"), F.sum(set_weight()).alias("total")
    return assignments.groupBy(*_HUB_GROUP_KEYS).agg(*size_aggs)


def _compare(
    shingle_sets: DataFrame,
    assignments: DataFrame,
    scheme: PartEnum,
    block_shingles: int,
    compare_fn: Callable[..., Iterator[tuple]],
    output_schema: pa.Schema = EDGE_SCHEMA,
) -> DataFrame:
    """Apply `compare_fn` to all nodes that share a signature and did not match the same hub."""
    candidates = _filter_candidates(shingle_sets)
    keyed_nodes = assignments.join(candidates, "node").select(
        "node",
        "n_shingles",
        col("signatures").alias("keys"),
        when(col("joined"), col("hub")).otherwise(col("node")).alias("group"),
        col("hub").alias("family"),
    )
    keyed_nodes = materialize_as_table(keyed_nodes)
    compare_fn = partial(compare_fn, percent=scheme.percent)
    return compare_in_tiles(
        keyed_nodes,
        candidates,
        scheme.percent,
        block_shingles,
        compare_fn,
        output_schema,
    )


def _find_tile_edges(
    tile: Tile, percent: int, every_link: bool = False
) -> Iterator[tuple]:
    signatures = HashSetIndex(tile.members.field("signatures"))
    return find_tile_edges(
        tile, percent, lambda *sides: signatures.overlaps(*sides) > 0, every_link
    )


def _count_tile_edges(
    tile: Tile, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tile's nodes that have edges, each with the total row count of its neighbors."""
    nodes, first_indices = np.unique(
        tile.members.field("node").to_numpy(), return_index=True
    )
    copy_counts = tile.members.field("copies").to_numpy()[first_indices]
    link_counts = np.zeros(len(nodes), np.int64)
    for sources, targets, _ in _find_tile_edges(tile, percent, every_link=True):
        source_index = nodes.searchsorted(sources[0])
        target_indices = nodes.searchsorted(targets)
        link_counts[source_index] += copy_counts[target_indices].sum()
        link_counts[target_indices] += copy_counts[source_index]
    yield nodes[link_counts > 0], link_counts[link_counts > 0]
