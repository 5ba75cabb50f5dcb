"""Test term coverage, redundancy, components and contrasts against brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from termsieve.operators import gram
from termsieve.operators.components import connected_components
from termsieve.operators.gram import gram_matrix
from termsieve.plans import criteria, criteria_sql
from termsieve.plans.dictionary import greedy_term_cover, low_redundancy_terms
from tests.brute_force import Corpus
from tests.compare import assert_matches_sql, assert_rows, on_corpora
from tests.corpora import make_reviews, write_tables


@on_corpora("small", "odd", "empty")
def test_greedy_cover(spark, data_dir):
    corpus, expected = Corpus.of_reviews(data_dir), []
    for category, ranking in corpus.ranking.items():
        uncovered = {
            doc_id
            for doc_id, (name, _) in enumerate(corpus.documents)
            if name == category
        }
        for pick_no in range(1, 11):
            term = max(
                ranking[:75], key=lambda term: len(corpus.holders[term] & uncovered)
            )
            if newly_covered := len(corpus.holders[term] & uncovered):
                uncovered -= corpus.holders[term]
                covered = corpus.n_c[category] - len(uncovered)
                expected.append((category, pick_no, term, newly_covered, covered))
    assert_rows(greedy_term_cover(spark, data_dir), expected)


def _expected_low_redundancy_terms(corpus, k):
    def jaccard(*terms):
        first, second = (corpus.holders[term] for term in terms)
        return Fraction(len(first & second), len(first | second))

    for category, ranking in corpus.ranking.items():
        selected = []
        for rank, term in enumerate(ranking, start=1):
            if len(selected) < k and all(
                jaccard(term, other) < 0.5 for other in selected
            ):
                selected.append(term)
                yield category, term, len(selected), rank, float(
                    corpus.scores[category, term]
                )


@on_corpora("small", "odd", "empty")
def test_low_redundancy_terms(spark, data_dir):
    expected = _expected_low_redundancy_terms(Corpus.of_reviews(data_dir), 75)
    assert_rows(low_redundancy_terms(spark, data_dir), expected)


def test_low_ranked_terms_replace_redundant_terms(spark, tmp_path):
    redundant_terms = [f"w{letter}" for letter in "abcdefghijklmnopqrstuvwx"]
    texts = [" ".join(set(redundant_terms) - {word}) for word in redundant_terms] + [
        "rare",
        "rarer",
    ]
    reviews = make_reviews(*(("Toy", text) for text in texts), *[("Book", "plot")] * 9)
    data_dir = write_tables(tmp_path, reviews=reviews)
    expected = list(_expected_low_redundancy_terms(Corpus.of_reviews(data_dir), 2))
    assert ("Toy", "rare", 2, 25) in [row[:4] for row in expected]
    assert_rows(low_redundancy_terms(spark, data_dir, k=2), expected)


@pytest.mark.parametrize("name", ["category_pair_contrast", "underused_terms"])
def test_pruning_preserves_results_for_small_k(spark, odd_dir, name):
    sql = f"FROM ({getattr(criteria_sql, name.upper())}) WHERE term_rank <= 2"
    assert_matches_sql(getattr(criteria, name)(spark, odd_dir, k=2), sql, odd_dir)


@pytest.mark.parametrize("block, capacity", [(None, 10**6), (None, 50), (8, 400)])
def test_gram_matrix(spark, block, capacity):
    rng = np.random.default_rng(2)
    matrix = rng.random((300, 30)) * (rng.random((300, 30)) < 0.1)
    matrix[0], weights = 1.0, rng.integers(1, 4, (300, 1))
    rows = [
        (np.flatnonzero(row).tolist(), row[row > 0].tolist(), weight.item())
        for row, weight in zip(matrix, weights)
    ]
    cooccurrence = (matrix > 0).T @ (weights * (matrix > 0))
    dot = matrix.T @ (weights * matrix)
    expected = [
        (i, j, cooccurrence[i, j].item(), dot[i, j].item())
        for i, j in np.argwhere(np.triu(cooccurrence)).tolist()
        if not block or i // block == j // block
    ]
    df = spark.createDataFrame(
        rows, "columns array<long>, values array<double>, copies long"
    )
    assert_rows(gram_matrix(df, block, capacity), expected)


def test_partial_gram_matrix_flushes_before_reading_next_batch():
    batches = iter(
        [pa.record_batch({"columns": [[0, 1, 2]] * 50, "copies": [1] * 50})] * 20
    )
    next(gram._partial_gram_matrix(batches, None, 100))
    assert len(list(batches)) == 19


def test_rows_spanning_many_blocks_are_aggregated_in_bounded_chunks(monkeypatch):
    sizes, aggregate = [], gram._add_up
    monkeypatch.setattr(
        gram, "_add_up", lambda t: sizes.append(sum(map(len, t))) or aggregate(t)
    )
    batch = pa.record_batch({"columns": [list(range(40))] * 500, "copies": [1] * 500})
    cells = pa.Table.from_batches(gram._partial_gram_matrix(iter([batch]), 2, 200))
    assert cells["together"].to_numpy().sum() == 500 * 20 * 3
    assert max(sizes) <= 2 * 200 + 40


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, edges_per_task):
    nodes = random.Random(4).sample(range(1000), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    cycle = nodes[250:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    edges_df = spark.createDataFrame(edges, "x long, y long")
    assert_rows(connected_components(edges_df, edges_per_task), expected)
