"""Check p-values, FDR, permutation tests and correspondence analysis against brute force."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from termsieve.functions.tails import fisher_p_value
from termsieve.operators import permutation
from termsieve.operators.merge_tree import merge_tree
from termsieve.operators.profiles import correspondence_axes
from termsieve.plans import criteria
from termsieve.plans.categories import category_correspondence_map, category_merge_tree
from termsieve.plans.corpus import review_counts
from termsieve.sources.tables import load_documents, load_stopwords
from tests.brute_force import Corpus
from tests.compare import assert_rows, on_corpora, run_concurrently


@pytest.mark.usefixtures("as_if_large")
@on_corpora("medium", "odd", "empty")
def test_significant_terms(spark, data_dir):
    corpus = Corpus.of_reviews(data_dir)
    tests = sorted(corpus.scores.items(), key=lambda item: item[1])
    expected, q_value = [], 1.0
    for rank, ((category, term), chi2) in zip(range(len(tests), 0, -1), tests):
        p_value = max(math.erfc(math.sqrt(chi2 / 2)), 1e-300)
        q_value = min(q_value, p_value * len(tests) / rank)
        share = Fraction(corpus.a[category, term], corpus.n_c[category])
        if q_value <= 0.05:
            is_overused = share * corpus.n > len(corpus.holders[term])
            expected.append(
                (term, category, float(chi2), p_value, q_value, is_overused)
            )
    assert_rows(criteria.significant_terms(spark, data_dir), expected)


def test_fisher_p_values_are_accurate_for_large_corpora(spark):
    def exact_p_value(a, f_t, n_c, n):
        draws, successes = sorted((f_t, n_c))
        tail_count = sum(
            math.comb(successes, x) * math.comb(n - successes, draws - x)
            for x in range(a, draws + 1)
        )
        return max(tail_count / math.comb(n, draws), 1e-300)

    n = 3 * 10**11
    cases = [(1, 1, n // 3, n), (4, 14, n // 3, n), (2, 500, 400, n), (90, 90, 1000, n)]
    cases += [
        (1, n // 100, 450, n),
        (3, n - 1, 4, n),
        (4, 5, 5, 6),
        (1, 1, 1, 2),
        (9, 64, 10, 130),
    ]
    margins = spark.createDataFrame(cases, "a long, f_t long, n_c long, n long")
    result = margins.select("*", fisher_p_value(*margins.columns))
    assert_rows(result, [(*case, exact_p_value(*case)) for case in cases])


@pytest.mark.parametrize("piece_length", [7, 10_000])
def test_permutation_max_scores_match_rescored_corpus(spark, odd_dir, piece_length):
    documents = load_documents(spark, odd_dir, "row_key")
    stopwords = load_stopwords(spark, odd_dir)
    counts = review_counts(spark, odd_dir).materialized()
    maxima = permutation.permutation_max_scores(
        documents, stopwords, counts, 6, 11, piece_length
    )

    positions = permutation.random_positions(documents, 11)
    indexed_texts = (
        documents.join(positions, "row_key").select("text", "position").collect()
    )
    sizes = Corpus.of_reviews(odd_dir).n_c
    labels = sorted(sizes.elements(), key=lambda name: (sizes[name], name))
    stopword_set = {row.term for row in stopwords.collect()}
    expected = []
    for permutation_id, (stride, offset) in enumerate(
        permutation.sample_permutations(len(labels), 6, 11)
    ):
        relabelled = [
            (labels[(pos * stride + offset) % len(labels)], text)
            for text, pos in indexed_texts
        ]
        permuted = Corpus(relabelled, stopword_set)
        assert permuted.n_c == sizes
        for category, (top_term, *_) in permuted.ranking.items():
            expected.append(
                (category, permutation_id, float(permuted.scores[category, top_term]))
            )
    assert_rows(maxima, expected)


def test_positions_map_to_categories_in_large_corpus():
    distinct_sizes = np.array([1, 3, 10**11, 2 * 10**11 + 7])
    repeats = np.array([2_000_000, 5, 2, 1])
    sizes = np.repeat(distinct_sizes, repeats)
    index = permutation.PositionCategoryIndex(distinct_sizes, repeats)
    ends = np.cumsum(sizes)
    labels = np.arange(len(sizes))
    for positions in (ends - sizes, ends - 1 - sizes // 2, ends - 1):
        assert (index.labels(positions) == labels).all()
    assert (index.size_of(labels) == sizes).all()
    n = int(sizes.sum())
    assert all(
        n * stride + offset < 2**63
        for stride, offset in permutation.sample_permutations(n, 9, 0)
    )


def test_permutation_thresholds_separate_signal_from_noise(spark, medium_dir):
    rows = criteria.permutation_score_thresholds(spark, medium_dir).collect()
    corpus = Corpus.of_reviews(medium_dir)
    assert len(rows) == sum(len(terms[:75]) for terms in corpus.ranking.values())
    for row in rows:
        assert row.exceeds_chance == (row.chi2 > row.threshold) == (row.p_value <= 0.05)
        if corpus.n_c[row.category] > 100 and row.term_rank == 1:
            assert row.exceeds_chance
        if corpus.a[row.category, row.term] == len(corpus.holders[row.term]) == 1:
            assert not row.exceeds_chance


def test_empty_corpus_has_no_permutation_thresholds(spark, empty_dir):
    assert criteria.permutation_score_thresholds(spark, empty_dir).collect() == []


def _assert_correspondence(result, counts):
    """Assert that the result matches a dense SVD, up to sign and rotation."""
    categories, terms = (sorted({pair[dim] for pair in counts}) for dim in (0, 1))
    table = np.array(
        [[counts.get((name, term), 0) for term in terms] for name in categories]
    )
    table = table / table.sum()
    mass = table.sum(axis=1)
    expected_freq = np.outer(table.sum(axis=1), table.sum(axis=0))
    residuals = (table - expected_freq) / np.sqrt(expected_freq)
    singular_values = [
        value for value in np.linalg.svdvals(residuals)[:2] if value >= 1e-6
    ]

    rows = {(row.axis, row.category): row for row in result.collect()}
    assert len(rows) == len(singular_values) * len(categories)
    vectors = []
    for axis, value in enumerate(singular_values, start=1):
        actual = np.array([rows[axis, name][2:] for name in categories])
        assert actual[:, 0] == pytest.approx(mass) and actual[:, 1] == pytest.approx(
            value**2
        )
        vectors.append(actual[:, 2] * np.sqrt(mass) / value)
        transformed = residuals @ (residuals.T @ vectors[-1])
        assert transformed == pytest.approx(value**2 * vectors[-1], abs=1e-9)
    if vectors:
        assert np.inner(vectors, vectors) == pytest.approx(
            np.eye(len(vectors)), abs=1e-9
        )


@on_corpora("small", "odd")
def test_correspondence_map(spark, data_dir):
    result = category_correspondence_map(spark, data_dir)
    _assert_correspondence(result, Corpus.of_reviews(data_dir).a)


def test_empty_corpus_has_empty_correspondence_map(spark, empty_dir):
    assert category_correspondence_map(spark, empty_dir).collect() == []


TABLES = {
    "one category": [[1, 2, 3]],
    "same profiles": [[1, 2, 3], [2, 4, 6], [3, 6, 9]],
    "one axis": [[5, 1, 0], [1, 2, 7]],
    "nothing shared": np.diag([1, 2, 3, 4]).tolist(),
    "three groups": [
        [1 + i * j % 4 + 40 * (i % 3 == j % 3) for j in range(20)] for i in range(14)
    ],
    "close values": (np.diag(np.arange(5000, 5016)) + 100).tolist(),
}


def _as_pairs(spark, table):
    counts = {(f"c{i}", f"t{j}"): int(a) for (i, j), a in np.ndenumerate(table) if a}
    rows = [(*pair, a) for pair, a in counts.items()]
    return spark.createDataFrame(rows, "category string, term string, a long"), counts


@pytest.mark.parametrize("max_dense", [0, 100], ids=["iterated", "dense"])
def test_iterative_and_dense_solvers_on_edge_case_tables(spark, max_dense):
    def check_table(name):
        pairs, counts = _as_pairs(spark, TABLES[name])
        _assert_correspondence(correspondence_axes(pairs, 2, max_dense), counts)

    run_concurrently(check_table, TABLES)


def _expected_merges(counts):
    categories, terms = (sorted({pair[dim] for pair in counts}) for dim in (0, 1))
    clusters = {
        name: np.array([counts.get((name, term), 0) for term in terms])
        for name in categories
    }
    sizes = dict.fromkeys(categories, 1)
    f_t = sum(clusters.values())
    total = sum(counts.values())

    def merge_loss(x, y):
        profile_diff = x / x.sum() - y / y.sum()
        return float(
            total * x.sum() * y.sum() / (x + y).sum() * (profile_diff**2 / f_t).sum()
        )

    for step in range(1, len(categories)):
        losses = {
            (g, h): merge_loss(clusters[g], clusters[h])
            for g, h in combinations(clusters, 2)
        }
        g, h = min(
            pair
            for pair in losses
            if losses[pair] <= min(losses.values()) + 1e-9 * total
        )
        clusters[g], sizes[g] = clusters[g] + clusters.pop(h), sizes[g] + sizes[h]
        yield step, g, h, sizes[g], losses[g, h]


@on_corpora("small", "odd", "empty")
def test_merge_tree(spark, data_dir):
    assert_rows(
        category_merge_tree(spark, data_dir),
        _expected_merges(Corpus.of_reviews(data_dir).a),
    )


def test_distributed_and_in_memory_merges_break_ties_identically(spark):
    pairs, counts = _as_pairs(spark, np.diag([9, 3, 3, 5, 3, 3]) + 1)
    run_concurrently(
        lambda max_dense: assert_rows(
            merge_tree(pairs, max_dense), _expected_merges(counts)
        ),
        [1, 4, 6],
    )
