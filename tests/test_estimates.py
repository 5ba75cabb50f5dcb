"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from termsieve.operators import sketches
from termsieve.operators.sampling import stratified_sample
from termsieve.plans import estimates
from termsieve.plans.corpus import review_postings
from tests.brute_force import Corpus
from tests.compare import assert_rows, on_corpora

on_all_corpora = on_corpora("medium", "odd", "empty")


def _split_postings(spark, data_dir):
    postings = review_postings(spark, data_dir)
    return [postings.filter(f"pmod(review_id, 2) = {parity}") for parity in (0, 1)]


def _assert_vocabularies(result, corpus):
    sizes = Counter(category for category, _ in corpus.a) + Counter(
        {"": len(corpus.holders)}
    )
    rows = result.collect()
    assert {row.category: row.n_docs for row in rows} == {**corpus.n_c, "": corpus.n}
    for row in rows:
        assert row.approx_terms == pytest.approx(sizes[row.category], rel=0.03)


@on_all_corpora
def test_approx_vocabulary_size_is_within_error_bounds(spark, data_dir):
    result = estimates.approx_vocabulary_size(spark, data_dir)
    _assert_vocabularies(result, Corpus.of_reviews(data_dir))


def test_vocabulary_sketches_are_mergeable(spark, medium_dir):
    first, second = map(
        sketches.vocabulary_sketches, _split_postings(spark, medium_dir)
    )
    merged = sketches.estimate_vocabularies(first.union(second))
    _assert_vocabularies(merged, Corpus.of_reviews(medium_dir))


def _assert_frequent_terms(result, corpus):
    actual = {(row.category, row.term): row for row in result.collect()}
    assert {
        pair for pair, a in corpus.a.items() if 50 * a >= corpus.n_c[pair[0]]
    } <= set(actual)
    for pair, row in actual.items():
        assert row.n_c == corpus.n_c[row.category]
        assert corpus.a[pair] >= 0.015 * row.n_c
        assert 0 <= row.approx_docs - corpus.a[pair] <= 0.005 * row.n_c


@on_all_corpora
def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    result = estimates.approx_frequent_terms(spark, data_dir)
    _assert_frequent_terms(result, Corpus.of_reviews(data_dir))


def test_undersized_frequent_terms_sketch_is_resized(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(sketches, "MAX_CAPACITY", 3000)
    result = sketches.frequent_terms(
        review_postings(spark, medium_dir), 0.02, 0.005, capacity=16
    )
    _assert_frequent_terms(result, Corpus.of_reviews(medium_dir))


def test_finds_frequent_terms_when_vocabulary_far_exceeds_sketch_capacity(spark):
    terms = "array('', concat('rare', id), if(id % 50 = 0, 'often', concat('other', id % 997)))"
    postings = spark.range(300_000).selectExpr(
        "'Toy' AS category", f"explode({terms}) AS term"
    )
    (row,) = sketches.frequent_terms(postings, 0.02, 0.005, capacity=2500).collect()
    assert row.term == "often" and 6000 <= row.approx_docs <= 7500


@on_all_corpora
def test_approx_term_counts_are_within_error_bounds(spark, data_dir):
    corpus = Corpus.of_reviews(data_dir)
    actual = dict(map(tuple, estimates.approx_term_counts(spark, data_dir).collect()))
    assert sorted(actual) == corpus.dictionary()
    errors = [n_docs - len(corpus.holders[term]) for term, n_docs in actual.items()]
    assert min(errors, default=0) >= 0
    assert (
        sum(error > 0.00002 * corpus.a.total() for error in errors) <= len(errors) / 100
    )


def test_count_min_sketches_merge_exactly_with_bounded_size(spark, small_dir):
    count_min = sketches.CountMin(width=64, depth=2)
    merged = count_min.merge(
        *map(count_min.summarize, _split_postings(spark, small_dir))
    )
    assert_rows(
        merged, count_min.summarize(review_postings(spark, small_dir)).collect()
    )
    assert merged.count() == 128


@on_all_corpora
def test_approx_score_quantiles_are_within_rank_error_bounds(spark, data_dir):
    corpus = Corpus.of_reviews(data_dir)
    rows = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert len({(row.category, row.per_mille) for row in rows}) == 4 * len(
        corpus.ranking
    )
    for category, per_mille, n_scores, value in rows:
        ascending = [
            float(corpus.scores[category, t])
            for t in reversed(corpus.ranking[category])
        ]
        ranks = [
            rank for rank, score in enumerate(ascending, start=1) if score == value
        ]
        assert n_scores == len(ascending)
        assert (
            min(abs(r - n_scores * per_mille / 1000) for r in ranks)
            <= 1 + 0.0005 * n_scores
        )


def test_sampled_top_terms_are_near_optimal_and_deterministic(
    spark, medium_dir, configure
):
    corpus = Corpus.of_reviews(medium_dir)
    rows = estimates.sampled_top_terms(spark, medium_dir).collect()
    for row in rows:
        n_c = corpus.n_c[row.category]
        assert row.sample_docs == min(n_c, max(math.ceil(n_c / 10), 300))
    optimum = sum(
        corpus.scores[c, t] for c, terms in corpus.ranking.items() for t in terms[:75]
    )
    assert sum(corpus.scores[row.category, row.term] for row in rows) >= 0.85 * optimum
    configure({"spark.sql.shuffle.partitions": "7"})
    assert_rows(estimates.sampled_top_terms(spark, medium_dir), rows)


@on_corpora("odd", "empty")
def test_sampling_all_rows_matches_exact_top_terms(spark, data_dir):
    corpus = Corpus.of_reviews(data_dir)
    expected = [
        (
            category,
            rank,
            corpus.n_c[category],
            term,
            float(corpus.scores[category, term]),
        )
        for category, terms in corpus.ranking.items()
        for rank, term in enumerate(terms[:75], start=1)
    ]
    assert_rows(estimates.sampled_top_terms(spark, data_dir), expected)


def test_stratified_sample_is_uniform_with_exact_stratum_sizes(spark):
    documents = spark.range(400_000).selectExpr(
        "id AS row_key", "least(id div 10, 2) AS category"
    )
    quotas = spark.createDataFrame(
        [(0, 10), (1, 1), (2, 40_001)], ["category", "sample_docs"]
    )
    sample = stratified_sample(documents, quotas)
    assert_rows(sample.groupBy("category").count(), quotas.collect())
    deciles = (
        sample.selectExpr("row_key div 40000 AS tenth")
        .groupBy("tenth")
        .count()
        .collect()
    )
    assert [row["count"] for row in deciles] == pytest.approx([4000] * 10, rel=0.06)
