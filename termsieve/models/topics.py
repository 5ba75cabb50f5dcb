"""Topic modelling over the selected terms, using latent Dirichlet allocation (Blei et al., 2003).

Fitting uses batch variational inference: every pass reads every review. Topics are a term table.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, nvl, transform

from termsieve.models.term_table import Entries, map_entries, random_rows, sum_per_term
from termsieve.operators.ranking import top_k
from termsieve.sources.scratch import materialize, release, supersede

STEPS_PER_REVIEW = 15
PARTITIONS_PER_CORE = 4


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to about five digits.

    Uses three steps of the recurrence followed by the asymptotic series.
    """
    shifted, product = x + 2.5, x * (x + 2)
    inverse = 1 / shifted
    series = shifted + (1 / 24 - 37 / 5760 * inverse * inverse) * inverse
    return series * np.exp((-3 * product - 2) / (product * (x + 1)))


def _infer_topic_counts(likelihood: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Infer counts by review, term and topic, for reviews with the same number of terms."""
    num_reviews, _, num_topics = likelihood.shape
    mixtures = np.ones((num_reviews, 1, num_topics))
    for _ in range(STEPS_PER_REVIEW - 1):
        scales = values / (likelihood @ mixtures.mT)
        mixtures = (
            _exp_digamma(1 / num_topics + mixtures * (scales.mT @ likelihood)) + 1e-100
        )
    return likelihood * mixtures * (values / (likelihood @ mixtures.mT))


def _assign_tokens(entries: Entries, totals: np.ndarray) -> np.ndarray:
    """Return the expected number of each entry's occurrences assigned to each topic."""
    indexes = entries.vectors["indexes"].flatten().to_numpy()
    _, first_idx, term_idx = np.unique(indexes, return_index=True, return_inverse=True)
    likelihood = _exp_digamma(entries.rows[first_idx]) / _exp_digamma(totals) + 1e-100
    lengths = np.bincount(entries.owner)
    counts = np.empty(entries.rows.shape)
    offsets = lengths.cumsum() - lengths
    for length in np.unique(lengths):
        entry_idx = offsets[lengths == length, None] + np.arange(length)
        counts[entry_idx] = _infer_topic_counts(
            likelihood[term_idx[entry_idx]], entries.values[entry_idx, None]
        )
    return counts


def _expected_counts(
    entries: Entries, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = _assign_tokens(entries, totals)
    return counts, counts.sum(axis=0, keepdims=True)


def _review_topic_mixtures(entries: Entries, totals: np.ndarray) -> pa.RecordBatch:
    mixtures = 1 / len(totals) + entries.sum_per_vector(_assign_tokens(entries, totals))
    mixtures /= mixtures.sum(axis=1, keepdims=True)
    return pa.record_batch(
        {"category": entries.vectors["category"], "mix": list(mixtures)}
    )


@dataclass(frozen=True)
class TopicModel:
    """Smoothed per-topic counts for each of ``size`` terms, and the ``totals`` per topic."""

    table: DataFrame
    size: int
    totals: np.ndarray


def materialize_training_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize vectors in balanced partitions across all cores, each sorted by vector length."""
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    partitioned = vectors.repartition(PARTITIONS_PER_CORE * parallelism, "review_id")
    return materialize(partitioned.sortWithinPartitions(F.size("indexes")))


def fit_topics(
    vectors: DataFrame,
    vocab_size: int,
    num_topics: int,
    seed: int = 0,
    unsettled: float = 0.01,
) -> TopicModel:
    """Fit a topic model to materialized, non-empty term count vectors.

    ``unsettled`` is the convergence tolerance: fitting stops once a pass reassigns at most that
    fraction of the tokens. Passes are fastest on vectors from :func:`materialize_training_vectors`.
    """
    table = random_rows(vectors, vocab_size, num_topics, seed)
    table = table.withColumn("row", expr("transform(row, x -> 1 + x / 2)"))
    totals = np.full(num_topics, float(vocab_size))
    prior = 1 / num_topics
    counts = nvl("counts", lit([0.0] * num_topics))
    smoothed = transform(counts, lambda count: count + prior).alias("next")
    change_expr = "aggregate(zip_with(row, next, (x, y) -> abs(x - y)), 0D, (s, x) -> s + x) AS change"
    while True:
        e_step = partial(_expected_counts, totals=totals)
        sums, (token_counts,) = sum_per_term(
            vectors, table, vocab_size * num_topics, num_topics, e_step
        )
        joined = table.join(sums.toDF("term_index", "counts"), "term_index", "left")
        updated = joined.select("*", smoothed).selectExpr(
            "term_index", "next AS row", change_expr
        )
        table = supersede(table, updated)
        totals = token_counts + vocab_size * prior
        release(sums)
        if table.agg(F.sum("change")).first()[0] <= 2 * unsettled * token_counts.sum():
            return TopicModel(table, vocab_size, totals)


def topic_terms(model: TopicModel, dictionary: DataFrame, num_terms: int) -> DataFrame:
    """Return each topic's most probable terms as ``(topic, term, place, weight)``."""
    weight = col("occurrences") / lit(model.totals.tolist())[col("topic")]
    counts = model.table.selectExpr(
        "term_index", "posexplode(row) AS (topic, occurrences)"
    )
    top_terms = top_k(
        counts, ["topic"], [desc("occurrences"), "term_index"], num_terms, "place"
    )
    joined = top_terms.join(dictionary, "term_index")
    return joined.select("topic", "term", "place", weight.alias("weight"))


def category_topic_mixtures(model: TopicModel, vectors: DataFrame) -> DataFrame:
    """Return each category's mean review topic mixture as ``(topic, category, place, weight)``."""
    infer = partial(_review_topic_mixtures, totals=model.totals)
    num_weights = model.size * len(model.totals)
    rank_expr = (
        "bigint(row_number() OVER (PARTITION BY category ORDER BY weight DESC, topic))"
    )
    return (
        map_entries(
            vectors,
            model.table,
            num_weights,
            infer,
            "category string, mix array<double>",
        )
        .selectExpr("category", "posexplode(mix) AS (topic, share)")
        .groupBy("category", "topic")
        .agg(expr("avg(share) AS weight"))
        .selectExpr("topic", "category", f"{rank_expr} AS place", "weight")
    )
