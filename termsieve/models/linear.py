"""A linear classifier on TF-IDF vectors, with its regularisation tuned on the training data.

The weight of a term for a category is the logarithm of its share of the category's TF-IDF values,
smoothed by the regularisation strength: multinomial naive Bayes on those vectors. The model is
sparse and is trained in one pass, so the same approach works for any number of categories and terms.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from termsieve.models.naive_bayes import NaiveBayes
from termsieve.operators.counting import Counts, count_by_category, relabel
from termsieve.sources.files import new_folder
from termsieve.sources.scratch import release

log = logging.getLogger(__name__)

SMOOTHING_STRENGTHS = (0.3, 0.03, 0.003)


def _as_entries(vectors: DataFrame) -> DataFrame:
    """Convert vectors to the naive Bayes input format, using each index as its term."""
    return vectors.withColumn("terms", col("indexes").cast("array<string>")).drop(
        "indexes"
    )


def _fit(sums: Counts, condition: str, strengths: Sequence[float]) -> NaiveBayes:
    """Fit one model per strength, numbered from 0, on the sums that match ``condition``.

    Smoothing by a strength is equivalent to dividing by it and applying add-one smoothing.
    """
    model_id = explode(lit(list(range(len(strengths)))))
    counts = relabel(
        sums, lambda df: df.filter(condition).withColumn("model", model_id), ["model"]
    )
    strength = lit(list(map(float, strengths)))[col("model")]
    pairs = counts.pairs.withColumn("a", col("a") / strength)
    return NaiveBayes.train(Counts(pairs, counts.sizes), pairs)


def _evaluate_smoothing(
    sums: Counts, holdout: DataFrame, strengths: Sequence[float]
) -> list[float]:
    """Return the holdout accuracy of each strength, training on the remaining examples."""
    models = _fit(sums, "NOT is_trial", strengths)
    model_ids = list(range(len(strengths)))
    scored = models.score(holdout.withColumn("model", explode(lit(model_ids)))).groupBy(
        "model"
    )
    accuracy = dict(scored.agg(expr("avg(double(predicted <=> category))")).collect())
    release(*vars(models).values())
    return [accuracy.get(model_id, 0.0) for model_id in model_ids]


@dataclass(frozen=True)
class LinearClassifier:
    """A saved ``model`` with its IDF ``dictionary``."""

    dictionary: DataFrame
    model: NaiveBayes

    @staticmethod
    def train(
        vectors: DataFrame,
        dictionary: DataFrame,
        path: str,
        strengths: Sequence[float] = SMOOTHING_STRENGTHS,
    ) -> None:
        """Fit on materialized ``(review_id, category, indexes, values)`` and save to a new folder.

        The strengths are evaluated on a 25% holdout set. The ``tuning`` table records the accuracy
        of each; ties go to the earlier strength.
        """
        spark = vectors.sparkSession
        is_holdout = expr("pmod(xxhash64(review_id), 4) = 0")
        examples = _as_entries(vectors).withColumn("is_trial", is_holdout)
        pairs = (
            examples.selectExpr(
                "*", "inline(arrays_zip(terms, values)) AS (term, value)"
            )
            .groupBy("is_trial", "category", "term")
            .agg(expr("sum(value) AS a"))
        )
        sums = Counts(pairs, count_by_category(examples, ["is_trial"])).materialized()
        accuracies = _evaluate_smoothing(sums, examples.filter("is_trial"), strengths)
        best_strength = strengths[accuracies.index(max(accuracies))]
        log.info(
            "strengths %s reach accuracies %s; taking %s",
            strengths,
            accuracies,
            best_strength,
        )
        tuning = pa.table(
            {"strength": list(map(float, strengths)), "accuracy": accuracies}
        )
        with new_folder(spark, path) as folder:
            dictionary.write.parquet(f"{folder}/dictionary")
            spark.createDataFrame(tuning).coalesce(1).write.parquet(f"{folder}/tuning")
            _fit(sums, "true", [best_strength]).save(f"{folder}/model")
        release(sums.pairs, sums.sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearClassifier":
        """Load the classifier that :meth:`train` saved at ``path``."""
        dictionary = spark.read.parquet(f"{path}/dictionary")
        return cls(dictionary, NaiveBayes.load(spark, f"{path}/model"))

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Replace each vector with its ``predicted`` category, or null if the model is empty."""
        scored = self.model.score(_as_entries(vectors).withColumn("model", lit(0)))
        return scored.select(*vectors.drop("indexes", "values").columns, "predicted")
