"""Naive Bayes on the presence of selected terms, trained from document counts alone.

For a document that contains ``m`` of the ``V`` dictionary terms, a category's score is
``ln(n_c / n) + sum of ln(a + 1) - m ln(S + V)``, where ``S`` sums the category's ``a`` over the
dictionary. A term that the category never uses adds nothing to the sum, so the model is sparse.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, inline, lit
from pyspark.sql.types import StructType

from termsieve.functions.text import distinct_terms
from termsieve.operators.counting import Counts
from termsieve.operators.documents import (
    DOCUMENT_MARKER,
    explode_terms,
    join_term_lookup,
    with_document_marker,
)
from termsieve.sources.files import new_folder
from termsieve.sources.scratch import materialize

TIE_WIDTH = 1e-9
MAX_BROADCAST_WEIGHTS = 8_000_000
MAX_BROADCAST_CATEGORIES = 2_000

_PREDICTION = (
    "predicted string, log_score double, probability double, known_terms bigint"
)


def _to_dense_model(
    dictionary: pa.Table, weights: pa.Table, categories: pa.Table
) -> tuple:
    """Convert one model to dense form, with its categories in code-point order."""
    categories = categories.sort_by("category")
    terms = dictionary["term"].combine_chunks()
    labels = categories["category"].combine_chunks()
    rows = pc.index_in(weights["category"], labels)
    columns = pc.index_in(weights["term"], terms)
    log_likelihood = np.outer(-categories["log_total"].to_numpy(), np.ones(len(terms)))
    log_likelihood[rows.to_numpy(), columns.to_numpy()] += weights["weight"].to_numpy()
    return terms, labels, categories["log_prior"].to_numpy(), log_likelihood


def _predict_dense(batch: pa.RecordBatch, model: tuple) -> list[pa.Array]:
    doc_terms, (terms, labels, log_prior, log_likelihood) = batch["terms"], model
    term_idx = pc.index_in(doc_terms.flatten(), terms).fill_null(-1).to_numpy()
    doc_idx = np.repeat(
        np.arange(len(doc_terms)), doc_terms.value_lengths().to_numpy()
    )[term_idx >= 0]
    values = (
        batch["values"].flatten().to_numpy()[term_idx >= 0]
        if "values" in batch.column_names
        else 1
    )
    term_idx = term_idx[term_idx >= 0]
    sums = [
        np.bincount(doc_idx, row[term_idx] * values, len(doc_terms))
        for row in log_likelihood
    ]
    scores = np.array(sums) + log_prior[:, None]
    best_idx = (scores >= scores.max(axis=0) - TIE_WIDTH).argmax(axis=0)
    log_score = scores[best_idx, np.arange(len(doc_terms))]
    probability = 1 / np.exp(scores - log_score).sum(axis=0)
    known_terms = np.bincount(doc_idx, minlength=len(doc_terms))
    return [
        labels.take(best_idx),
        *map(pa.array, (log_score, probability, known_terms)),
    ]


def _predict_batches(
    batches: Iterator[pa.RecordBatch], models: Broadcast, names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for model_id in batch["model"].unique():
            rows = batch.filter(pc.equal(batch["model"], model_id))
            if model := models.value.get(model_id.as_py()):
                predictions = _predict_dense(rows, model)
            else:
                predictions = [
                    pa.nulls(len(rows), dtype)
                    for dtype in ("string", "double", "double")
                ]
                predictions.append(pa.repeat(0, len(rows)))
            passthrough = rows.select(names[: -len(predictions)])
            yield pa.record_batch([*passthrough.columns, *predictions], names)


@dataclass(frozen=True)
class NaiveBayes:
    """A set of naive Bayes models, keyed by the integer column ``model``.

    The tables are ``dictionary (model, term)``, ``weights (model, term, category, weight)`` and
    ``categories (model, category, log_prior, log_total, dictionary_size)``.
    """

    dictionary: DataFrame
    weights: DataFrame
    categories: DataFrame

    @classmethod
    def train(cls, counts: Counts, term_lists: DataFrame) -> "NaiveBayes":
        """Train models from materialized counts and their term lists, both keyed by ``model``."""
        dictionary = materialize(term_lists.select("model", "term").distinct())
        weights = counts.pairs.join(dictionary, ["model", "term"])
        weights = materialize(weights.selectExpr("*", "ln(a + 1) AS weight"))
        totals = weights.groupBy("model", "category").agg(expr("sum(a) AS total"))
        dictionary_sizes = dictionary.groupBy("model").agg(
            expr("count(*) AS dictionary_size")
        )
        categories = (
            counts.sizes.join(totals, ["model", "category"], "left")
            .join(dictionary_sizes, "model", "left")
            .fillna(0, ["total", "dictionary_size"])
            .selectExpr(
                "model",
                "category",
                "ln(n_c / n) AS log_prior",
                "ln(greatest(total + dictionary_size, 1)) AS log_total",
                "dictionary_size",
            )
        )
        weights = weights.select("model", "term", "category", "weight")
        return cls(dictionary, weights, materialize(categories))

    def save(self, path: str) -> None:
        """Write the three tables to a new folder as Parquet."""
        with new_folder(self.weights.sparkSession, path) as folder:
            for name, table in vars(self).items():
                table.write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        """Load the models saved at ``path``."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )

    def predict(
        self,
        documents: DataFrame,
        model: Column,
        max_weights: int = MAX_BROADCAST_WEIGHTS,
    ) -> DataFrame:
        """Return one prediction per review and model ID; ``model`` may be a generator expression.

        ``text`` is replaced by ``predicted``, its ``log_score`` and ``probability``, and the
        number of ``known_terms``. Near ties go to the first category. A model with no training
        data predicts null. Models within the size limits are broadcast, and larger ones are
        joined. Deduplication runs last to avoid shuffling the text.
        """
        inputs = documents.withColumn("terms", distinct_terms()).drop("text")
        inputs = inputs.withColumn("model", model)
        if not self._is_small(max_weights):
            return self.score_by_joins(self._known_terms(inputs))
        return self._predict_by_broadcast(inputs).dropDuplicates(["review_id", "model"])

    def score(self, vectors: DataFrame) -> DataFrame:
        """Score vectors like :meth:`score_by_joins`, but broadcast the models if they are small."""
        is_small = self._is_small(MAX_BROADCAST_WEIGHTS)
        return (
            self._predict_by_broadcast(vectors)
            if is_small
            else self.score_by_joins(vectors)
        )

    def _is_small(self, max_weights: int) -> bool:
        num_weights, num_categories = self.categories.selectExpr(
            "sum(dictionary_size)", "count(*)"
        ).first()
        return (
            num_weights or 0
        ) <= max_weights and num_categories <= MAX_BROADCAST_CATEGORIES

    def _predict_by_broadcast(self, documents: DataFrame) -> DataFrame:
        tables = [
            table.toArrow()
            for table in (self.dictionary, self.weights, self.categories)
        ]
        models = {
            model_id: _to_dense_model(
                *(table.filter(pc.field("model") == model_id) for table in tables)
            )
            for model_id in tables[-1]["model"].unique().to_pylist()
        }
        broadcast_models = documents.sparkSession.sparkContext.broadcast(models)
        passthrough_schema = documents.drop("terms", "values").schema
        schema = StructType([*passthrough_schema, *StructType.fromDDL(_PREDICTION)])
        predict = partial(_predict_batches, models=broadcast_models, names=schema.names)
        return documents.mapInArrow(predict, schema)

    def _known_terms(self, documents: DataFrame) -> DataFrame:
        """Deduplicate reviews, keep only their dictionary ``terms`` and set all ``values`` to 1."""
        postings = explode_terms(documents, with_document_marker("terms"))
        lookup = self.dictionary.selectExpr("*", "term AS known")
        return (
            join_term_lookup(postings, lookup, ["model", "term"])
            .groupBy(*documents.drop("terms").columns)
            .agg(expr("collect_set(known) AS terms"))
            .withColumn("values", expr("array_repeat(1D, size(terms))"))
        )

    def score_by_joins(self, vectors: DataFrame) -> DataFrame:
        """Predict for distinct rows whose dictionary ``terms`` are weighted by ``values``.

        Weights are summed per row and category. The document marker is the join key for the priors.
        """
        keys = vectors.drop("terms", "values").columns
        entries = vectors.selectExpr(
            "*",
            "bigint(size(terms)) AS known_terms",
            "aggregate(values, 0D, (sum, value) -> sum + value) AS mass",
        ).select(
            *keys,
            "known_terms",
            "mass",
            inline(arrays_zip(with_document_marker("terms"), "values")).alias(
                "term", "value"
            ),
        )
        priors = self.categories.select(
            "model", lit(DOCUMENT_MARKER), "category", "log_prior", "log_total"
        )
        weights = self.weights.selectExpr(
            "model", "term", "category AS predicted", "weight", "0D AS log_total"
        ).union(priors)
        argmax_expr = (
            f"min(struct(predicted, score)) FILTER (WHERE score >= best - {TIE_WIDTH}D)"
        )
        return (
            join_term_lookup(entries, weights, ["model", "term"], has_marks=True)
            .groupBy(*keys, "known_terms", "predicted")
            .agg(expr("sum(coalesce(value, 1D) * weight - mass * log_total) AS score"))
            .withColumn("best", F.max("score").over(Window.partitionBy(*keys)))
            .groupBy(*keys, "known_terms", "best")
            .agg(
                expr(f"{argmax_expr} AS winner"),
                expr("sum(exp(score - best)) AS evidence"),
            )
            .selectExpr(
                *keys,
                "winner.predicted",
                "winner.score AS log_score",
                "exp(winner.score - best) / evidence AS probability",
                "known_terms",
            )
        )
