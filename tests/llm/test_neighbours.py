"""Tests for graph-based nearest neighbour search against brute-force inner product search."""

import math

import numpy as np
import pytest

from termsieve.llm import edges, neighbours
from termsieve.llm.neighbours import (
    build_index,
    measure_recall,
    search,
    search_to_recall,
)
from termsieve.llm.queries import nearest_embeddings
from tests.compare import assert_rows
from tests.llm.texts import table

SCHEMA = "vec_id long, embedding array<double>"


def _exact_neighbours(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def _assert_recall(result, expected):
    actual = {(row.query_id, row.vec_id): row.score for row in result.collect()}
    expected = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12) for pair in hits
    )


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/embeddings.parquet").drop("label").collect()
    )
    queries = [row for row in rows if row.vec_id % 20 == 0]
    _assert_recall(
        nearest_embeddings(spark, medium_dir), _exact_neighbours(queries, rows, 20)
    )


def test_nn_descent_recovers_from_poor_init_and_handles_unindexed_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "RANDOM_GROUP", 40)
    monkeypatch.setattr(edges, "FOLD_EDGES", 100)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 10))
    rows = list(enumerate(np.vstack([points, points[[0] * 1500]]).tolist()))
    queries = [
        *enumerate(rng.normal(size=(30, 10)).tolist(), start=-30),
        rows[0],
        rows[4000],
    ]
    index = build_index(table(spark, rows, SCHEMA), degree=12)

    inner_products = points @ points.T - np.diag(np.full(3000, np.inf))
    top_scores = [row.scores[0] for row in index.graph.collect()]
    assert (
        len(top_scores) == 3000
        and sum(top_scores) > 0.97 * inner_products.max(axis=1).sum()
    )
    result = search(index, table(spark, queries, SCHEMA), k=10, beam=48)
    _assert_recall(result, _exact_neighbours(queries, rows, 10))


def test_search_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(
    spark, as_if_large
):
    valid = [
        (5, [1.0, 0.0]),
        (-2, [1.0, 0.0]),
        (7, [1.0, 3.0]),
        (3, [-2.0]),
        (9, [0.0, 1e100]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    ignored = [valid[0], *enumerate(invalid_vectors, start=20), (None, [9.0, 9.0])]
    df = table(spark, valid + ignored, SCHEMA)
    assert_rows(search(build_index(df), df), _exact_neighbours(valid, valid, 20))


def test_edges_stay_within_bounded_shards_and_all_shards_are_searched(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_NODES", 400)
    points = list(enumerate(np.random.default_rng(5).normal(size=(1200, 10)).tolist()))
    index = build_index(table(spark, points, SCHEMA), degree=12)
    adjacency_lists = index.graph.collect()
    assert index.shards == 3 and len(adjacency_lists) == len(points)
    assert all(
        neighbour % 3 == row.node % 3
        for row in adjacency_lists
        for neighbour in row.others
    )
    result = search(index, table(spark, points[:40], SCHEMA), k=10, beam=48)
    _assert_recall(result, _exact_neighbours(points[:40], points, 10))


def test_search_handles_empty_or_single_node_shards_and_float32_overflow(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_NODES", 1)
    points = [(i, [2.0**120 * (i - 3), 2.0**120]) for i in range(9)]
    df = table(spark, points, "vec_id long, embedding array<float>")
    assert_rows(search(build_index(df), df, k=4), _exact_neighbours(points, points, 4))


def test_recall_is_measured_against_all_rows(spark):
    points = list(enumerate(np.random.default_rng(3).normal(size=(200, 5)).tolist()))
    df = table(spark, points, SCHEMA)
    schema = "query_id long, rank int, id long, score double"
    result = spark.createDataFrame(
        _exact_neighbours(points, points, 11), schema
    ).filter("rank != 3")
    assert measure_recall(df, df, result, k=10, sample=50) == pytest.approx(0.9)
    duplicated = table(spark, sorted(points * 2) + points, SCHEMA)
    assert measure_recall(
        duplicated, duplicated, result, k=10, sample=50
    ) == pytest.approx(0.9)


def test_beam_width_increases_until_target_recall_is_reached(spark, monkeypatch):
    rng = np.random.default_rng(4)
    points = list(enumerate(rng.normal(size=(600, 24)).tolist()))
    queries = list(enumerate(rng.normal(size=(40, 24)).tolist(), start=-40))
    points_df = table(spark, points, SCHEMA)
    queries_df = table(spark, queries, SCHEMA)
    index = build_index(points_df, degree=10)
    result = search_to_recall(index, points_df, queries_df, k=5, recall=0.97, beam=10)
    _assert_recall(result, _exact_neighbours(queries, points, 5))
    monkeypatch.setattr(neighbours, "MAX_BEAM", 10)
    with pytest.raises(RuntimeError, match="higher degree"):
        search_to_recall(index, points_df, queries_df, k=5, recall=0.97, beam=10)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = table(spark, rows, SCHEMA)
    result = search(build_index(rows), rows)
    assert result.collect() == [] and measure_recall(rows, rows, result) == 1
