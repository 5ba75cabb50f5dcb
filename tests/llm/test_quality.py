"""Tests for the quality classifier on held-out labels and edge-case rows."""

import random
import zlib

import numpy as np
import pytest

from termsieve.llm import quality
from termsieve.llm.queries import quality_labels, quality_scores
from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    table,
)


def _labels_df(spark, rows):
    return table(spark, rows, "doc_id long, label int")


def test_held_out_accuracy_on_both_classes(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality_scores(spark, medium_dir).join(labels, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    train_ids = {row.doc_id for row in quality_labels(spark, medium_dir).collect()}
    assert not any(row.held_out and row.doc_id in train_ids for row in rows)
    for label in (0, 1):
        held_out_rows = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_blockwise_knn_matches_brute_force():
    rng = np.random.default_rng(0)
    vectors, examples = (
        quality._l2_normalize(rng.normal(size=(n, 6))) for n in (300, 90)
    )
    labels = rng.integers(2, size=90).astype(float)
    expected = []
    for similarities in vectors @ examples.T:
        nearest = np.argsort(-similarities)[:5]
        expected.append(np.average(labels[nearest], weights=similarities[nearest]))
    assert quality.predict_knn(vectors, examples, labels, 5) == pytest.approx(
        expected, abs=1e-8
    )


def test_knn_includes_ties_and_falls_back_to_mean_label_at_zero_similarity():
    examples = np.eye(3)[[0, 0, 0, 0, 1]]
    labels = np.array([1.0, 0, 0, 0, 1])
    assert quality.predict_knn(np.eye(3), examples, labels, 1).tolist() == [
        0.25,
        1,
        0.4,
    ]


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(9)
    # Documents with odd-numbered IDs contain synthetic low-quality text.
    texts = [prose(rng).replace(" ", "$$ | " if i % 2 else " ") for i in range(80)]
    texts += [prose(rng, 5000), *EDGE_CASE_TEXTS]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    labels = [(i, 1 - i % 2) for i in range(60)]
    labels += [(0, 1), (2, None), (4, 7), (None, 0), (999, 0)]
    options = {"neighbours": 5, "max_examples": 40}
    rows = quality.score_quality(docs, _labels_df(spark, labels), **options).collect()
    scores = dict(rows)
    assert len(rows) == len(texts) + 2 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[i] for i in range(84)] == [1, 0] * 40 + [1, 0, 0, 0] and scores[
        None
    ] == 0
    filtered_df = quality.filter_by_quality(docs, _labels_df(spark, labels), **options)
    assert_rows(
        filtered_df.select("doc_id"), [row[:1] for row in rows if row.score >= 0.5]
    )
    assert_columns_preserved(filtered_df, docs)


def test_handles_empty_documents_or_labels_table(spark):
    assert (
        quality.score_quality(
            documents(spark, []), _labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
    scores = quality.score_quality(
        documents(spark, [(1, "text"), (2, None)]), _labels_df(spark, [])
    )
    assert_rows(scores, [(1, 0.5), (2, 0.0)])
