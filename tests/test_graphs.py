"""Check the graph algorithms used by the substitution reports against brute-force results."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from shiftlens.operators import graphs
from tests.support.compare import collect_sorted_tuples


def exact_page_rank(weights: dict[tuple, int]) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15) / len(nodes))
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_of_long_path_star_and_pair(spark):
    # The path is long enough to need about ten iterations; query planning time must not grow.
    nodes = range(1000, 51_000)
    path = random.Random(5).sample(nodes, len(nodes))
    star_edges = [(77, leaf) for leaf in range(10, 200)]
    edges = [*pairwise(path), *star_edges, (2, 1), (1, 2), (3, 3)]
    components = graphs.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )

    assert collect_sorted_tuples(components) == [
        *((node, 1, 2) for node in (1, 2)),
        *((node, 10, 190) for node in range(10, 200)),
        *((node, 1000, len(nodes)) for node in nodes),
    ]


def test_connected_components_of_sparse_random_graph(spark):
    rng = random.Random(7)
    edges = [tuple(map(str, rng.sample(range(600), 2))) for _ in range(330)]
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)

    components = graphs.connected_components(
        spark.createDataFrame(edges, ["src", "dst"])
    )
    assert collect_sorted_tuples(components) == sorted(
        (n, min(c), len(c)) for n, c in component_by_node.items()
    )


def test_page_rank_converges_on_slow_mixing_cycle(spark):
    weights = {
        ("a", "b"): 1,
        ("b", "a"): 5,
        ("c", "a"): 3,
        ("c", "sink"): 1,
        ("d", "c"): 2,
    }
    edges = spark.createDataFrame(
        [(*e, w) for e, w in weights.items()], ["src", "dst", "weight"]
    )
    scores = dict(collect_sorted_tuples(graphs.page_rank(edges), "node", "score"))
    assert scores == pytest.approx(exact_page_rank(weights), rel=0.004)


def test_matching_of_complete_bipartite_graph_is_perfect_and_deterministic(spark):
    pairs = [(left, right) for left in range(12) for right in range(12)]
    edges = spark.createDataFrame(pairs, ["left", "right"])
    matched = collect_sorted_tuples(graphs.maximal_matching(edges, ["left"], ["right"]))

    assert (
        [left for left, _ in matched]
        == sorted(right for _, right in matched)
        == [*range(12)]
    )
    assert (
        collect_sorted_tuples(
            graphs.maximal_matching(edges.repartition(3), ["left"], ["right"])
        )
        == matched
    )
