"""Connected components by randomised contraction (Boegeholz, Brand and Todor 2020)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tileloom.operators.rows import Row, map_rows
from tileloom.session import checkpoint

# Once the graph has contracted to at most this many edges, finish with union-find in a single task.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` that shares an edge (`a`, `b`) with another node with its `component` (a member's ID).

    Each iteration maps every node to the node with the smallest hash among itself and its neighbours. This
    removes a constant fraction of the nodes, so even a long chain needs only O(log n) iterations, and
    high-degree nodes are handled by an ordinary aggregation.
    """
    edges = checkpoint(_canonicalize_edges(edges))
    mappings = []
    while edges.count() > max_edges_per_task:
        seed = len(mappings)
        neighbour_rank, node_rank = (
            f"struct(xxhash64({name}, {seed}) AS rank, {name} AS id)"
            for name in ("other", "node")
        )
        representative = f"least(min({neighbour_rank}), {node_rank})"
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        mappings.append(
            checkpoint(
                symmetric_edges.groupBy("node").agg(
                    expr(f"{representative}.id AS component")
                )
            )
        )
        edges = checkpoint(
            _canonicalize_edges(
                relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    node_type = edges.schema["a"].dataType.simpleString()
    labels = map_rows(
        edges.coalesce(1),
        _union_find,
        f"node {node_type}, component {node_type}",
        ["a", "b"],
    )
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` with their component labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    return (
        df.join(label_lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _union_find(edges: Iterator[Row]) -> Iterator[Row]:
    parent = {}

    def find_root(node: object) -> object:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted((find_root(edge["a"]), find_root(edge["b"])))
        parent[max_root] = min_root
    for node in parent:
        yield {"node": node, "component": find_root(node)}
