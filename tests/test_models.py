"""Tests for feature vectors, classifiers, clustering and topic models."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from termsieve.models import naive_bayes, term_table, topics
from termsieve.models.clusters import k_means
from termsieve.models.naive_bayes import NaiveBayes
from termsieve.models.topics import fit_topics
from termsieve.plans import classifiers, vectors
from termsieve.plans.classifiers_sql import NAIVE_BAYES_PREDICTIONS
from termsieve.plans.vectors_sql import TFIDF_FEATURE_VECTORS
from termsieve.sources.scratch import materialize
from termsieve.sources.tables import load_documents
from tests.brute_force import Corpus
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    on_corpora,
    arrow_to_tuples,
    run_sql,
    run_concurrently,
)
from tests.corpora import make_reviews, read_rows, write_tables

DEGENERATE = {
    "one category": make_reviews(*[("Toy", "kite")] * 6, (None, "kite")),
    "no terms": make_reviews(*[("Toy", ""), ("Book", None), ("Toy", "x")] * 3),
    "one vector": make_reviews(("Toy", "kite"), ("Book", "")),
    "all held out": make_reviews(*[(None, "kite")] * 4, ("Toy", "kite")),
}


def test_saved_vectors_are_mllib_compatible(spark, odd_dir, tmp_path):
    entries = vectors.tfidf_feature_vectors(
        spark, odd_dir, output=f"{tmp_path}/out"
    ).collect()
    dictionary = (
        spark.read.parquet(f"{tmp_path}/out/dictionary").orderBy("term_index").collect()
    )
    saved = {
        row.review_id: row
        for row in spark.read.parquet(f"{tmp_path}/out/vectors").collect()
    }
    labels = {
        r["review_id"]: r["category"]
        for r in read_rows(odd_dir, "reviews")
        if r["category"]
    }
    assert [row.term for row in dictionary] == Corpus.of_reviews(odd_dir).dictionary()
    assert {review_id: row.category for review_id, row in saved.items()} == labels
    assert {row.features.size for row in saved.values()} == {len(dictionary)}
    assert all(
        saved[row.review_id].features[row.term_index] == row.weight for row in entries
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_and_broadcast_predictions_match(spark, odd_dir, tmp_path):
    classifiers.naive_bayes_predictions(spark, odd_dir, output=f"{tmp_path}/model")
    model = NaiveBayes.load(spark, f"{tmp_path}/model")
    documents = load_documents(spark, odd_dir)
    trained_and_untrained = explode(lit([0, 1]))
    joined = model.predict(documents, trained_and_untrained, max_weights=0)
    assert_rows(joined, model.predict(documents, trained_and_untrained).collect())


def _held_out_accuracy(rows):
    return np.mean([row[2] == row[3] for row in rows if row[1]])


@pytest.fixture(params=["broadcast", "joined"])
def either_plan(request, monkeypatch):
    if request.param == "joined":
        for module in (naive_bayes, term_table):
            monkeypatch.setattr(module, "MAX_BROADCAST_WEIGHTS", 0)


def test_linear_model_accuracy_is_close_to_naive_bayes(
    spark, medium_dir, tmp_path, either_plan
):
    output = f"{tmp_path}/model"
    rows = classifiers.linear_category_classifier(
        spark, medium_dir, output=output
    ).collect()
    baseline = arrow_to_tuples(run_sql(NAIVE_BAYES_PREDICTIONS, medium_dir))
    assert sorted(row[:3] for row in rows) == sorted(row[:3] for row in baseline)
    assert _held_out_accuracy(rows) >= _held_out_accuracy(baseline) - 0.04
    assert spark.read.parquet(f"{output}/tuning").where("accuracy > 0.3").count() >= 3


def test_model_format_is_independent_of_category_count(spark, tmp_path):
    def check(count):
        words = [
            "".join("abcdefghij"[int(d)] for d in f"{n:05}") for n in range(30 * count)
        ]
        texts = [
            (str(n), " ".join(words[n::count])) for n in range(count) for _ in range(3)
        ]
        data_dir = write_tables(tmp_path / str(count), reviews=make_reviews(*texts))
        result = classifiers.linear_category_classifier(
            spark, data_dir, output=f"{data_dir}/out"
        )
        assert result.where("predicted = category").count() == len(texts)
        assert NaiveBayes.load(spark, f"{data_dir}/out/model").weights.count() == len(
            words
        )

    run_concurrently(check, [22, 300])


def test_held_out_labels_do_not_leak_into_linear_model(spark, odd_dir, tmp_path):
    relabelled = [
        (
            {**row, "category": "Leak"}
            if row["category"] and row["review_id"] % 5 == 0
            else row
        )
        for row in read_rows(odd_dir, "reviews")
    ]
    stopwords = read_rows(odd_dir, "stopword_lines")
    relabelled_dir = write_tables(
        tmp_path, reviews=relabelled, stopword_lines=stopwords
    )
    before, after = (
        classifiers.linear_category_classifier(spark, data_dir).drop("category")
        for data_dir in (odd_dir, relabelled_dir)
    )
    assert_rows(after, before.collect())


def _check_degenerate(spark, base_dir, name):
    data_dir = write_tables(base_dir / name, reviews=DEGENERATE[name])
    bayes_df = classifiers.naive_bayes_predictions(spark, data_dir)
    assert_matches_sql(bayes_df, NAIVE_BAYES_PREDICTIONS, data_dir)
    rows = classifiers.linear_category_classifier(spark, data_dir).collect()
    classes = {row.category for row in rows if not row.held_out}
    assert len(rows) == bayes_df.count() and {row.predicted for row in rows} <= (
        classes or {None}
    )
    has_vector = name == "one vector"
    assert vectors.review_clusters(spark, data_dir).count() == has_vector
    assert (vectors.review_topics(spark, data_dir, topics=2).count() > 0) == has_vector


def test_models_on_degenerate_corpora(spark, tmp_path):
    run_concurrently(lambda name: _check_degenerate(spark, tmp_path, name), DEGENERATE)


def _distances_to_means(matrix, labels):
    groups, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [matrix[assignments == i].mean(axis=0) for i in range(len(groups))]
    )
    distances = 1 - 2 * matrix @ centroids.T + (centroids**2).sum(axis=1)
    return distances[np.arange(len(matrix)), assignments], distances.min(axis=1)


@on_corpora("medium", "odd")
def test_clusters_are_compact_and_converged(spark, data_dir):
    entries = run_sql(TFIDF_FEATURE_VECTORS, data_dir).to_pandas()
    dense = entries.pivot(index="review_id", columns="term", values="weight").fillna(
        0.0
    )
    reviews, categories, clusters = zip(
        *sorted(vectors.review_clusters(spark, data_dir).collect())
    )
    matrix = dense.to_numpy()
    assert list(reviews) == list(dense.index) and set(clusters) <= set(range(22))

    dists, min_dists = _distances_to_means(matrix, clusters)
    assert np.mean(dists <= min_dists + 1e-12) >= 0.97
    total_ss = _distances_to_means(matrix, [0] * len(matrix))[0].sum()
    assert total_ss - dists.sum() >= 0.75 * (
        total_ss - _distances_to_means(matrix, categories)[0].sum()
    )
    vector_keys = [row.round(12).tobytes() for row in matrix]
    assert len(set(zip(vector_keys, clusters))) == len(set(vector_keys))


def test_k_means_runs_to_convergence_on_slowly_converging_data(spark):
    """With increasingly sparse points on a line, cluster boundaries move little per iteration."""
    points = np.column_stack([np.linspace(0.1, 3, 500) ** 2, np.ones(500)])
    rows = [(i, "", [0, 1], point) for i, point in enumerate(points.tolist())]
    result = k_means(_vectors_df(spark, rows), 2, 12, unsettled=0)
    _, labels = np.unique(
        [row.cluster_id for row in sorted(result.collect())], return_inverse=True
    )
    means = np.array(
        [points[labels == i].mean(axis=0) for i in range(labels.max() + 1)]
    )
    assert (
        len(means) > 1
        and (((points[:, None] - means) ** 2).sum(axis=2).argmin(1) == labels).all()
    )


def _vectors_df(spark, rows):
    schema = (
        "review_id long, category string, indexes array<long>, values array<double>"
    )
    return materialize(spark.createDataFrame(rows, schema).coalesce(1))


def test_topic_model_counts_every_term_occurrence(spark, either_plan):
    columns = [
        "id AS review_id",
        "array(id % 7, 7) AS indexes",
        "array(1, id % 3 + 1) AS values",
    ]
    model = fit_topics(spark.range(105_000).selectExpr(*columns), 8, 2, unsettled=0.2)
    occurrences = [sum(row.row) - 1 for row in sorted(model.table.collect())]
    assert occurrences == pytest.approx([15_000] * 7 + [210_000])


def test_topic_training_partitions_are_balanced_and_sorted_by_length(spark):
    df = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS review_id", "sequence(0, id % 9) indexes"
    )
    files = topics.materialize_training_vectors(df).inputFiles()
    partitions = [
        [len(indexes) for indexes in pq.read_table(file)["indexes"]] for file in files
    ]
    assert sum(map(len, partitions)) == 4000 and max(map(len, partitions)) < 400
    assert all(lengths == sorted(lengths) for lengths in partitions)


def test_batched_topic_assignment_matches_per_review_assignment():
    rng = np.random.default_rng(6)
    weights = rng.random((12, 4)) * 9 + 0.25
    lengths = rng.integers(1, 8, 40)
    indexes = [np.sort(rng.choice(12, length, replace=False)) for length in lengths]
    review_idx = np.arange(40).repeat(lengths)
    values = rng.integers(1, 4, lengths.sum())
    rows = weights[np.concatenate(indexes)]
    totals = weights.sum(axis=0)
    entries = term_table.Entries(
        pa.record_batch({"indexes": indexes}), review_idx, values, rows
    )
    actual = topics._assign_tokens(entries, totals)
    for mask in review_idx == np.arange(40)[:, None]:
        scores = likelihood = topics._exp_digamma(rows[mask]) / topics._exp_digamma(
            totals
        )
        for _ in range(topics.STEPS_PER_REVIEW):
            counts = scores * (values[mask] / scores.sum(axis=1))[:, None]
            scores = likelihood * topics._exp_digamma(0.25 + counts.sum(axis=0))
        assert actual[mask] == pytest.approx(counts, rel=1e-10)


def test_topic_model_recovers_ground_truth_vocabularies(spark, tmp_path):
    rng = random.Random(9)
    categories = ["Toy", "Book", "Music"]
    texts = [
        (
            category,
            " ".join(category + letter for letter in rng.choices("abcdefghijkl", k=8)),
        )
        for category in rng.choices(categories, k=600)
    ]
    reviews = make_reviews(*texts, ("Silent", None), (None, "toya booka"))
    data_dir = write_tables(tmp_path, reviews=reviews + reviews[:5])
    terms = defaultdict(list)
    mixtures = defaultdict(dict)
    for row in vectors.review_topics(spark, data_dir, topics=3).collect():
        if row.kind == "term":
            terms[row.topic].append(row.name[:-1])
        else:
            mixtures[row.name][row.place] = row
    assert set(mixtures) == set(categories)
    for category, mixture in mixtures.items():
        assert sum(row.weight for row in mixture.values()) == pytest.approx(1)
        assert (
            mixture[1].weight > 0.8
            and terms[mixture[1].topic] == [category.lower()] * 10
        )
