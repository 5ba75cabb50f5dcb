"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected components in MapReduce and beyond" (2014). It never
increases the number of edges, and needs few iterations even for long chains.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termsieve.operators.joins import join_skewed
from termsieve.sources.scratch import materialize, release, supersede

EDGES_PER_TASK = 200_000


def _min_neighbour(edges: DataFrame) -> DataFrame:
    min_node = expr("least(min(other), node) AS least")
    degree = expr("count(*) AS degree")
    return materialize(edges.groupBy("node").agg(min_node, degree))


def _relink_to_min_neighbour(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Link each edge's ``other`` endpoint to the minimum neighbour of its ``node``.

    A high-degree node may hold most of the edges, so a skew join spreads them over all tasks.
    """
    joined = join_skewed(edges, min_neighbours, ["node"], "degree", "other")
    return joined.filter("other != least").selectExpr("other AS node", "least AS other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the edges with links from each node's larger neighbours to its minimum neighbour."""
    reversed_edges = edges.select("other", "node").toDF("node", "other")
    min_neighbours = _min_neighbour(edges.union(reversed_edges))
    relinked = supersede(
        edges, _relink_to_min_neighbour(reversed_edges, min_neighbours).distinct()
    )
    release(min_neighbours)
    return relinked


def _small_star(edges: DataFrame) -> DataFrame:
    """Replace the edges with links from each node and its smaller neighbours to their minimum."""
    min_neighbours = _min_neighbour(edges)
    relinked = supersede(
        edges,
        _relink_to_min_neighbour(edges, min_neighbours)
        .union(min_neighbours.drop("degree"))
        .distinct(),
    )
    release(min_neighbours)
    return relinked


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a star's centre or a leaf with exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_leaf)"
    )
    flagged = endpoints.groupBy("node").agg(
        expr("any(is_leaf) AND count(*) > 1 AS is_astray")
    )
    return flagged.filter("is_astray").isEmpty()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition with stars that connect the same nodes."""
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for node, other in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            low, high = sorted((find_root(node), find_root(other)))
            parent[high] = low
    leaves = [node for node in parent if find_root(node) != node]
    if leaves:
        yield pa.record_batch(
            {"node": leaves, "other": [find_root(node) for node in leaves]}
        )


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for an edge list with two bigint columns.

    A root is its component's minimum node and has no row of its own. Each iteration first contracts
    a bounded number of edges within each partition, so a small graph needs only one iteration.
    """
    links = links.toDF("x", "y").filter("x != y")
    edges = materialize(
        links.selectExpr("greatest(x, y) AS node", "least(x, y) AS other")
    )
    num_partitions = edges.count() // edges_per_task + 1
    while True:
        edges = supersede(
            edges,
            edges.repartition(num_partitions).mapInArrow(_union_find, edges.schema),
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))
