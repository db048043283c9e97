"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps reconnect a node's neighbours to the minimum node in its neighbourhood, which preserves
connectivity and never increases the edge count. They repeat until each component is a star centred
on its minimum node. The edges of a high-degree node are never collected in a single task, and each
iteration is materialized, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, nullif

from shiftlens.operators.grouping import count_keys_by_table, with_group_totals
from shiftlens.workspace import materialize_as_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`src`, `dst`) with its minimum reachable node, as `component`.

    The minimum node of each component is omitted from the result. Edge direction, self-loops and
    duplicate edges are ignored.
    """
    endpoints = greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    current_edges = edges.select(*endpoints).filter("high != low")
    while True:
        current_edges = materialize_as_table(
            small_star(large_star(current_edges)).distinct()
        )
        if _is_star_forest(current_edges):
            return current_edges.toDF("node", "component")


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    incident_edges = edges.select("*", explode(array("high", "low")).alias("node"))
    edges_with_min = with_group_totals(
        incident_edges, ["node"], edges.columns, lowest=(F.min, "low")
    )
    return edges_with_min.filter("node = low").select(
        "high", col("lowest").alias("low")
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_totals(edges, ["high"], ["low"], lowest=(F.min, "low"))
    return edges_with_min.select(
        coalesce(nullif("low", "lowest"), "high"), "lowest"
    ).toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = {
        side: edges.select(col(side).alias("node")) for side in ("high", "low")
    }
    return (
        count_keys_by_table(endpoints, ["node"])
        .filter("high > 0 AND high + low > 1")
        .isEmpty()
    )
