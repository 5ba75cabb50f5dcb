"""Test Stupid Backoff scores against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from termsieve.llm import corpus_counts, language_model
from termsieve.llm.language_model import score_documents
from termsieve.llm.queries import backoff_scores
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents


def _ngrams(text, order):
    padded = [None] * (order - 1) + (text or "").encode().lower().split()
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def _count_ngrams(text, order):
    ngrams = _ngrams(text, order)
    counts = Counter(ngram[start:] for ngram in ngrams for start in range(order + 1))
    return counts + Counter((None,) * length for length in range(1, order) if ngrams)


def _expected_scores(rows, order=3, is_train=lambda doc_id: True):
    per_doc = [
        _count_ngrams(text, order) if is_train(doc_id) else Counter()
        for doc_id, text in rows
    ]
    total_counts = Counter()
    for counts in per_doc:
        total_counts.update(counts)
    for (doc_id, text), doc_counts in zip(rows, per_doc):
        score, matches = 0.0, [0] * (order + 1)
        for ngram in _ngrams(text, order):
            while len(ngram) > 1 and total_counts[ngram] == doc_counts[ngram]:
                ngram, score = ngram[1:], score + math.log10(0.4)
            count, context = (
                total_counts[key] - doc_counts[key] for key in (ngram, ngram[:-1])
            )
            score += math.log10(max(count, 1) / max(context, 1))
            matches[len(ngram) if count else 0] += 1
        n = sum(matches)
        yield doc_id, n, score, 10 ** (-score / n) if n else None, matches


def _make_rows():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["W0"]
    weights = [1 / (rank + 1) for rank in range(len(vocabulary))]
    lengths = [*rng.choices(range(1, 40), k=150), 40_000]
    texts = [" ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths]
    rows = list(enumerate(EDGE_CASE_TEXTS + texts))
    return [*rows, rows[10], (None, "w1 w2 unheard")]


def test_scores_use_leave_one_out_counts(spark):
    assert_rows(
        score_documents(documents(spark, _make_rows())), _expected_scores(_make_rows())
    )


def test_multilevel_aggregation_with_training_subset(spark, monkeypatch):
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 3)
    docs = documents(spark, _make_rows())
    is_even = col("doc_id") % 2 == 0
    result = score_documents(
        docs, order=4, train=is_even, block_bytes=12_000, fan_out=3
    )
    assert_rows(
        result,
        _expected_scores(
            _make_rows(), 4, lambda doc_id: doc_id is not None and doc_id % 2 == 0
        ),
    )


def test_scores_sample_documents(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        backoff_scores(spark, small_dir),
        [(*row[:-1], *row[-1]) for row in _expected_scores(rows)],
    )


def test_texts_are_shuffled_once(spark, small_dir, monkeypatch):
    captured = []
    monkeypatch.setattr(
        language_model, "materialize", lambda df: captured.append(df) or df
    )
    backoff_scores(spark, small_dir)
    captured[0].collect()
    plan = (
        captured[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_empty_and_single_document_corpora(spark, rows):
    assert_rows(score_documents(documents(spark, rows)), _expected_scores(rows))
