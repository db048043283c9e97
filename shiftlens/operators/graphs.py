"""Graph algorithms implemented as iterative joins and aggregations.

Adjacency lists are never collected in one task: joins use `lookup`, which salts high-degree
nodes. Each iteration is materialized, so losing an executor recomputes at most that iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shiftlens.operators.grouping import keep_first
from shiftlens.operators.joins import fits_broadcast, lookup
from shiftlens.workspace import materialize, materialize_as_table

_RANK_STEPS_PER_CHECK = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`src`, `dst`) with its `component` (minimum node) and `size`.

    Edge direction and self-loops are ignored. Uses randomised contraction (Bögeholz et al.,
    2020): each iteration merges nodes into neighbours and shrinks the graph by a constant factor,
    so the number of iterations is logarithmic regardless of the graph's diameter.
    """
    graph = _distinct_edges(edges)
    contractions: list[tuple[DataFrame, bool]] = []
    is_small = False
    while not contractions or not graph.isEmpty():
        seed = len(contractions)
        min_neighbours = materialize(_min_priority_neighbours(graph, seed))
        is_small = is_small or fits_broadcast(min_neighbours)
        leaders = materialize(_shortcut_leaders(min_neighbours, seed, is_small))
        contractions.append((leaders, is_small))
        graph = _distinct_edges(
            _relabel_nodes(
                _relabel_nodes(graph, "src", leaders, is_small),
                "dst",
                leaders,
                is_small,
            )
        )

    roots, is_small = contractions.pop()
    for leaders, leaders_are_small in reversed(contractions):
        roots = _relabel_nodes(leaders, "leader", roots, is_small)
        is_small = leaders_are_small
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(roots, components, ["leader"], spread_by=["node"]).drop("leader")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Compute the PageRank `score` and `incoming` weight per `node` from (`src`, `dst`, `weight`).

    Weights must be positive. Dangling nodes distribute their score uniformly across all nodes.
    This only rescales the solution of `x = 1 + damping * flow(x)`, so that equation is iterated
    and the result normalized once at the end. Once no `x` changes by more than `tolerance` in an
    iteration, every score is within that relative error of the fixed point.
    """
    edges = materialize(edges)
    ends = edges.select(
        col("src").alias("node"), col("weight").alias("outgoing")
    ).unionByName(
        edges.select(col("dst").alias("node"), col("weight").alias("incoming")),
        allowMissingColumns=True,
    )
    nodes = materialize(
        ends.groupBy("node").agg(
            F.sum("outgoing").alias("outgoing"),
            zeroifnull(F.sum("incoming")).alias("incoming"),
        )
    )
    is_small = fits_broadcast(nodes)

    def join_on_src(edges_df: DataFrame, node_attrs: DataFrame) -> DataFrame:
        src_attrs = node_attrs.withColumnRenamed("node", "src")
        return lookup(
            edges_df,
            src_attrs,
            ["src"],
            "inner",
            spread_by=["dst"],
            table_fits=is_small,
        )

    # Zero-weight self-loops keep every node, and its previous rank, in each iteration's result.
    transitions = materialize(
        join_on_src(edges, nodes)
        .select(
            "src", "dst", (damping * col("weight") / col("outgoing")).alias("share")
        )
        .union(nodes.select("node", "node", lit(0.0)))
    )
    ranks = nodes.select("node", lit(1.0).alias("x"))
    while True:
        for _ in range(_RANK_STEPS_PER_CHECK):
            contributions = join_on_src(transitions, ranks.select("node", "x"))
            ranks = contributions.groupBy(col("dst").alias("node")).agg(
                (1 + F.sum(col("share") * col("x"))).alias("x"),
                F.max(when(col("src") == col("dst"), col("x"))).alias("last"),
            )
        ranks = materialize_as_table(ranks)
        max_delta, total = ranks.agg(F.max(col("x") - col("last")), F.sum("x")).first()
        if max_delta is None or max_delta <= tolerance:
            score = (col("x") / lit(total)).alias("score")
            return nodes.join(ranks, "node").select("node", "incoming", score)


def maximal_matching(
    edges: DataFrame, left: Sequence[str], right: Sequence[str]
) -> DataFrame:
    """Find a maximal bipartite matching between the `left` and `right` keys.

    In each iteration, every unmatched left key proposes one edge and every right key accepts one
    proposal, both chosen by edge hash. The result is deterministic and takes a logarithmic
    number of iterations. `edges` is read several times, so materialize it first.
    """
    columns = list(dict.fromkeys([*left, *right]))
    active = edges.select(*columns)
    matched = [active.limit(0)]
    while not active.isEmpty():
        priority = [xxhash64(*columns, lit(len(matched))), *columns]
        accepted = materialize(
            keep_first(keep_first(active, left, priority), right, priority)
        )
        matched.append(accepted)
        is_small = fits_broadcast(accepted)
        for keys in (left, right):
            used = accepted.select(*keys)
            active = lookup(
                active, used, keys, "left_anti", spread_by=columns, table_fits=is_small
            )
        active = materialize_as_table(active)
    return reduce(DataFrame.unionByName, matched)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(col("src") != col("dst")).select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return materialize_as_table(canonical_edges.distinct())


def _random_priority(column: str, seed: int) -> Column:
    """Build a (hash, node) struct that sorts nodes in a different pseudorandom order per seed."""
    return struct(xxhash64(column, lit(seed)).alias("draw"), col(column).alias("node"))


def _min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Select the neighbour with the lowest random priority as the `leader` of each `node`."""
    symmetric_edges = edges.union(edges.select("dst", "src")).toDF("node", "neighbour")
    return symmetric_edges.groupBy("node").agg(
        F.min(_random_priority("neighbour", seed))["node"].alias("leader")
    )


def _shortcut_leaders(leaders: DataFrame, seed: int, is_small: bool) -> DataFrame:
    """Use the leader's own leader if its priority is lower, so stars contract in one iteration."""
    two_hop = _relabel_nodes(
        leaders.withColumn("further", col("leader")), "further", leaders, is_small
    )
    min_priority = least(
        _random_priority("leader", seed), _random_priority("further", seed)
    )
    return two_hop.select("node", min_priority["node"].alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, is_small: bool
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = lookup(df, mapping, [column], spread_by=df.columns, table_fits=is_small)
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
