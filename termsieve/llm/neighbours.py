"""Approximate nearest neighbours by inner product, using beam search over an NN-descent graph.

The graph is initialized with random neighbours. Each iteration joins a node's forward and reverse
neighbours to their vectors and compares them pairwise, because a neighbour's neighbour is likely
to be a neighbour too (Dong et al., "Efficient k-nearest neighbor graph construction for generic
similarity measures", 2011). A query keeps a beam of the best nodes visited so far and expands them
best-first until the beam stops improving.

Nodes are hash-partitioned into shards of bounded size, with no edges between shards. The per-node
cost of an iteration is therefore independent of the total node count, and graph traversal needs no
shuffle between steps. Each query searches every shard, and the per-shard results are merged.

Identical vectors are deduplicated into one node, so many duplicates cost no more than one row.
Neither the graph nor the vectors are ever broadcast, and each task holds at most one shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from termsieve.llm.batches import from_list_array, offsets_to_group_ids, places
from termsieve.llm.edges import (
    LISTS,
    Edges,
    bar,
    node_block_id,
    mark_visited,
    merge,
    reverse_edges,
)
from termsieve.operators.ranking import top_k
from termsieve.sources.scratch import materialize, release, supersede

SHARD_NODES, SHARD_VALUES = 1 << 16, 1 << 23
BLOCK_VALUES = 20_000_000
STEP_VALUES = 1 << 18
RANDOM_GROUP = 256
PROPOSALS = 4
ENTRY_NODES = 16
BEAM, MAX_BEAM = 192, 6144


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of ``rows (vec_id, node)``, ``vectors (node, vector)`` and bidirectional edges.

    ``blocks`` is a multiple of ``shards``, so each block belongs to exactly one shard.
    """

    rows: DataFrame
    vectors: DataFrame
    graph: DataFrame
    width: int
    dimension: int
    blocks: int
    shards: int


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, node, vector)`` for rows with an id and a finite, non-zero embedding."""
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    df = df.filter(isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0))
    ids = col("vec_id").cast("bigint")
    return df.select(ids, xxhash64(vector).alias("node"), vector.alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    offsets, values = from_list_array(vectors)
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return matrix


def _find_row_indices(nodes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    sort_idx = nodes.argsort()
    return sort_idx[np.searchsorted(nodes[sort_idx], targets)]


def _num_shards(n_vectors: int, dimension: int) -> int:
    return max(
        math.ceil(n_vectors / SHARD_NODES), n_vectors * dimension // SHARD_VALUES + 1
    )


def _explode_shard_blocks(n_shards: int, n_blocks: int) -> Column:
    """Explode into one row per block of the shard that contains ``node``."""
    return explode(
        sequence(pmod("node", lit(n_shards)), lit(n_blocks - 1), lit(n_shards))
    )


def _random_neighbours(
    vectors: DataFrame, n_nodes: int, dimension: int, degree: int, n_shards: int
) -> DataFrame:
    """Initialize the graph with each node's nearest neighbours in two small random groups.

    The groups overlap enough to keep each shard connected.
    """

    def find_group_neighbours(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        matrix = _to_matrix(group["vector"], dimension).astype(float)
        scores = matrix @ matrix.T
        ranked = (-scores).argsort(axis=1)
        row_idx = np.arange(len(nodes))
        nearest = ranked[ranked != row_idx[:, None]].reshape(len(nodes), -1)[:, :degree]
        i = row_idx.repeat(nearest.shape[1])
        j = nearest.ravel()
        return pa.table(Edges.found([(nodes[i], nodes[j], scores[i, j])]).lists())

    n_groups = lit(max(n_nodes // n_shards // RANDOM_GROUP, 1))
    assignments = vectors.select(
        "*", node_block_id("node", n_shards), explode(lit([0, 1])).alias("draw")
    )
    assignments = assignments.withColumn(
        "group", pmod(xxhash64("node", "draw"), n_groups)
    )
    return assignments.groupBy("block", "draw", "group").applyInArrow(
        find_group_neighbours, LISTS
    )


def _local_joins(
    adjacency: DataFrame,
    vectors: DataFrame,
    dimension: int,
    degree: int,
    n_blocks: int,
    n_shards: int,
) -> DataFrame:
    """Run the NN-descent local join to propose edges between neighbours of the same node.

    A pair qualifies if either neighbour is new and its score exceeds the source node's threshold.
    Each vector is shuffled once to every block of adjacency lists in its shard.
    """

    def propose_edges(block: pa.Table, shard: pa.Table) -> pa.Table:
        nodes = shard["node"].to_numpy()
        thresholds = shard["bar"].to_numpy()
        matrix = _to_matrix(shard["vector"], dimension)
        offsets, neighbours = from_list_array(block["others"])
        width = np.diff(offsets).max()
        neighbour_idx = np.full((len(block), width), -1)
        is_new = np.zeros((len(block), width), bool)
        coords = offsets_to_group_ids(offsets), places(offsets)
        neighbour_idx[coords], is_new[coords] = (
            _find_row_indices(nodes, neighbours),
            from_list_array(block["fresh"])[1],
        )
        edges = []
        batch_size = STEP_VALUES // (width * max(width, dimension)) + 1
        for start in range(0, len(block), batch_size):
            rows = neighbour_idx[start : start + batch_size]
            new = is_new[start : start + batch_size]
            points = matrix[rows].astype(float)
            pair_mask = (new[:, :, None] | new[:, None, :]) & (
                rows[:, :, None] != rows[:, None, :]
            )
            scores = np.where(
                pair_mask & (rows >= 0)[:, None, :], points @ points.mT, -np.inf
            )
            scores, (group, i) = scores[rows >= 0], np.nonzero(rows >= 0)
            for _ in range(PROPOSALS):
                best = np.arange(len(scores)), scores.argmax(axis=1)
                source = rows[group, i]
                target = rows[group, best[1]]
                score = scores[best]
                accepted = score > thresholds[source]
                edges.append(
                    (nodes[source[accepted]], nodes[target[accepted]], score[accepted])
                )
                scores[best] = -np.inf
        return pa.table(Edges.found(edges).best(degree).lists())

    active = adjacency.filter("array_contains(fresh, true)")
    active = active.select(node_block_id("node", n_blocks), "others", "fresh")
    shard_data = vectors.join(adjacency.select("node", bar(degree)), "node")
    shard_data = shard_data.withColumn(
        "needed_by", _explode_shard_blocks(n_shards, n_blocks)
    ).groupBy("needed_by")
    return (
        active.groupBy("block").cogroup(shard_data).applyInArrow(propose_edges, LISTS)
    )


def build_index(
    embeddings: DataFrame, degree: int = 40, tolerance: float = 0.15
) -> NeighbourIndex:
    """Build an index over ``embeddings (vec_id, embedding)`` with ``degree`` neighbours per node.

    NN-descent stops when an iteration replaces at most a fraction ``tolerance`` of the edges. Rows
    are skipped if the id is null, or if the vector is null, empty, all zeros or contains a null or
    non-finite value. Shorter vectors are zero-padded.
    """
    valid_df = _filter_valid_vectors(embeddings)
    vectors = materialize(valid_df.select("node", "vector").dropDuplicates(["node"]))
    n_nodes, dimension = vectors.agg(
        count("*"), expr("nvl(max(size(vector)), 1)")
    ).first()
    width = 2 * degree
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_nodes * width * max(dimension, 64) / BLOCK_VALUES), 2 * parallelism
    )
    n_shards = _num_shards(n_nodes, dimension)
    n_blocks = n_shards * math.ceil(n_blocks / n_shards)
    candidates = _random_neighbours(vectors, n_nodes, dimension, degree, n_shards)
    adjacency = None
    while True:
        graph = materialize(merge(candidates, degree, n_blocks))
        bidirectional = merge(graph.union(reverse_edges(graph, width)), width, n_blocks)
        adjacency = (
            materialize(bidirectional)
            if adjacency is None
            else supersede(adjacency, bidirectional)
        )
        n_updates = graph.agg(F.sum(size(array_remove("fresh", False)))).first()[0] or 0
        release(graph)
        if n_updates <= tolerance * degree * n_nodes:
            id_mapping = materialize(valid_df.select("vec_id", "node"))
            return NeighbourIndex(
                id_mapping, vectors, adjacency, width, dimension, n_blocks, n_shards
            )
        new_edges = _local_joins(
            adjacency, vectors, dimension, degree, n_blocks, n_shards
        )
        candidates = mark_visited(adjacency).union(new_edges)


def _beam_search(
    query: np.ndarray,
    frontier: np.ndarray,
    matrix: np.ndarray,
    adjacency: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run beam search from the rows in ``frontier`` and return the final beam's row indices."""
    # Scale the query to avoid float32 overflow; this preserves the ranking of the inner products.
    query = (query / (np.abs(query).max() or 1) / len(query)).astype(matrix.dtype)
    visited = np.zeros(len(matrix), np.int32)
    rows = frontier[:0]
    scores = query[:0]
    unexpanded = np.zeros(0, bool)
    while len(frontier):
        frontier = frontier.compress(visited.take(frontier) == 0)
        visited[frontier] = visit_order = np.arange(
            1, len(frontier) + 1, dtype=np.int32
        )
        frontier = frontier.compress(visited.take(frontier) == visit_order)
        rows = np.concatenate([rows, frontier])
        scores = np.concatenate([scores, matrix.take(frontier, axis=0) @ query])
        unexpanded = np.concatenate([unexpanded, np.ones(len(frontier), bool)])
        top_idx = scores.argpartition(-min(beam, len(rows)))[-beam:]
        top_idx = top_idx[scores[top_idx].argsort()[::-1]]
        rows = rows[top_idx]
        scores = scores[top_idx]
        unexpanded = unexpanded[top_idx]
        to_expand = unexpanded.nonzero()[0][: beam // 4 + 1]
        unexpanded[to_expand] = False
        frontier = adjacency.take(rows[to_expand], axis=0).ravel()
    return rows


def _greedy_search(
    index: NeighbourIndex, queries: DataFrame, beam: int, k: int
) -> DataFrame:
    """Return edges from ``queries (node, vector)`` to the top ``k`` hits per shard, including ties.

    Each search starts from a few fixed entry nodes, plus the query's own node if it is in the
    shard. Each task processes one shard and a bounded partition of the queries.
    """
    dimension = index.dimension
    width = index.width
    n_shards = index.shards

    def search_shard(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_batch) or not len(shard):
            return pa.table(Edges.found([]).lists())
        nodes = shard["node"].to_numpy()
        matrix = _to_matrix(shard["vector"], dimension)
        # Pad short adjacency lists with self-loops, which the search skips as already visited.
        adjacency = np.arange(len(nodes), dtype=np.int32)[:, None].repeat(width, axis=1)
        degrees = pc.list_value_length(shard["others"]).fill_null(0).to_numpy()
        targets = pc.index_in(pc.list_flatten(shard["others"]), shard["node"])
        adjacency[np.arange(width) < degrees[:, None]] = targets.to_numpy()
        entry_points = nodes.argsort()[:ENTRY_NODES]
        edges = []
        start_idx = (
            pc.index_in(query_batch["node"], shard["node"])
            .fill_null(int(entry_points[0]))
            .to_numpy()
        )
        query_matrix = _to_matrix(query_batch["vector"], dimension)
        for node, start, query in zip(
            query_batch["node"].to_numpy(), start_idx, query_matrix
        ):
            rows = _beam_search(
                query, np.append(entry_points, start), matrix, adjacency, beam
            )
            scores = matrix[rows] @ query.astype(float)
            threshold = np.sort(scores)[-k:][0]
            in_top_k = (scores >= threshold) | (
                scores >= threshold - 1e-12 * abs(threshold)
            )
            edges.append(
                (np.full(in_top_k.sum(), node), nodes[rows[in_top_k]], scores[in_top_k])
            )
        return pa.table(Edges.found(edges).lists())

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        _num_shards(queries.count(), dimension), math.ceil(2 * parallelism / n_shards)
    )
    first_block = pmod("node", lit(n_partitions)) * n_shards
    query_blocks = queries.withColumn(
        "block", explode(sequence(first_block, first_block + n_shards - 1))
    )
    shard_data = index.vectors.join(
        index.graph.select("node", "others"), "node", "left"
    )
    shard_data = shard_data.withColumn(
        "needed_by", _explode_shard_blocks(n_shards, n_shards * n_partitions)
    )
    results = (
        query_blocks.groupBy("block")
        .cogroup(shard_data.groupBy("needed_by"))
        .applyInArrow(search_shard, LISTS)
    )
    return materialize(merge(results, beam, index.blocks))


def search(
    index: NeighbourIndex, queries: DataFrame, k: int = 20, beam: int = BEAM
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` neighbours.

    ``queries`` has the same columns and validity rules as the indexed rows. The row with the
    query's own id is excluded. Scores are exact double-precision inner products, and ties are
    broken by the smaller id. Duplicate ids are returned once, with their highest score. A wider
    ``beam`` improves recall. Empty input returns no rows.
    """
    truncated = F.slice("vector", 1, index.dimension)
    valid_queries = materialize(
        _filter_valid_vectors(queries).withColumn("vector", truncated)
    )
    unique_queries = materialize(
        valid_queries.select("node", "vector").dropDuplicates(["node"])
    )
    beam = max(beam, 2 * k)
    candidates = _greedy_search(index, unique_queries, beam, k + 1)

    within_tolerance = "scores[i] >= bar - 1e-12 * abs(bar)"
    nearest = candidates.select("*", bar(k + 1)).selectExpr(
        "node AS query",
        f"explode(filter(others, (_, i) -> i <= {k} OR {within_tolerance})) AS node",
    )
    product = "zip_with(asking, vector, (x, y) -> nvl(double(x) * double(y), 0))"
    duplicate_rank = "dense_rank() OVER (PARTITION BY node ORDER BY vec_id)"
    capped_ids = index.rows.withColumn("copy", expr(duplicate_rank)).filter(
        f"copy <= {k + 1}"
    )
    scored = materialize(
        nearest.join(index.vectors, "node")
        .join(unique_queries.toDF("query", "asking"), "query")
        .selectExpr(
            "query", "node", f"aggregate({product}, 0d, (sum, x) -> sum + x) AS score"
        )
        .join(capped_ids.distinct(), "node")
    )
    release(candidates, unique_queries)
    rank = expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return (
        valid_queries.selectExpr("vec_id AS query_id", "node AS query")
        .join(scored, "query")
        .filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def measure_recall(
    embeddings: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    sample: int = 200,
) -> float:
    """Estimate recall@k of the :func:`search` ``results`` against a brute-force search.

    Up to ``sample`` queries are compared with all ``embeddings`` in batches. A row that ties with a
    true neighbour counts as a hit, and duplicate ids count once. Recall is 1 if there are no true
    neighbours.
    """
    sampled = (
        _filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"))
        .limit(sample)
        .distinct()
        .toArrow()
    )
    dimension = int(np.diff(from_list_array(sampled["vector"])[0]).max(initial=1))
    query_ids = sampled["vec_id"].to_numpy()
    query_matrix = _to_matrix(sampled["vector"], dimension).astype(float)

    def find_exact_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (unsorted.sort_by("vec_id") for unsorted in batches):
            vec_ids, group_starts = np.unique(
                batch["vec_id"].to_numpy(), return_index=True
            )
            scores = query_matrix @ _to_matrix(batch["vector"], dimension).T
            scores = np.maximum.reduceat(scores, group_starts, axis=1)
            scores[query_ids[:, None] == vec_ids] = -np.inf
            top_idx = scores.argsort(axis=1)[:, -k:]
            query_idx = np.arange(len(query_ids)).repeat(top_idx.shape[1])
            vec_idx = top_idx.ravel()
            pairs = {"query_id": query_ids[query_idx], "vec_id": vec_ids[vec_idx]}
            yield pa.record_batch(pairs | {"exact": scores[query_idx, vec_idx]})

    candidates = _filter_valid_vectors(embeddings).withColumn(
        "vector", F.slice("vector", 1, dimension)
    )
    exact_df = candidates.mapInArrow(
        find_exact_top_k, "query_id bigint, vec_id bigint, exact double"
    )
    exact_df = exact_df.groupBy("query_id", "vec_id").agg(F.max("exact").alias("exact"))
    exact_df = top_k(
        exact_df.filter(col("exact") > -math.inf),
        ["query_id"],
        [desc("exact")],
        k,
        "rank",
    )
    thresholds = exact_df.groupBy("query_id").agg(
        expr("min(exact) AS bar"), expr("count(*) AS wanted")
    )
    hits = thresholds.join(results, "query_id", "left").groupBy("query_id", "wanted")
    hits = hits.agg(expr("count_if(score >= bar - 1e-12 * abs(bar)) AS hits"))
    return hits.selectExpr("nvl(sum(least(hits, wanted)) / sum(wanted), 1)").first()[0]


def search_to_recall(
    index: NeighbourIndex,
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.92,
    beam: int = BEAM,
) -> DataFrame:
    """Run :func:`search`, doubling the beam width until the measured recall reaches ``recall``.

    ``embeddings`` must be the indexed rows. The required width depends on their count and how they
    cluster. The search also stops once the beam can hold every node, since a wider one cannot help.
    Raises ``RuntimeError`` if even ``MAX_BEAM`` misses the target, meaning the graph is too sparse.
    """
    n_nodes = index.vectors.count()
    beam = max(beam, 2 * k)
    while True:
        results = materialize(search(index, queries, k, beam))
        if (
            beam >= n_nodes
            or (actual_recall := measure_recall(embeddings, queries, results, k))
            >= recall
        ):
            return results
        release(results)
        if beam >= MAX_BEAM:
            raise RuntimeError(
                f"recall is only {actual_recall:.2f}; the index needs a higher degree"
            )
        beam = min(2 * beam, MAX_BEAM)
