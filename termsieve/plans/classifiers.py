"""Category classifiers trained on the selected terms. These jobs use deduplicated reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from termsieve.models.features import weigh_terms, with_idf
from termsieve.models.linear import SMOOTHING_STRENGTHS, LinearClassifier
from termsieve.models.naive_bayes import NaiveBayes
from termsieve.models.product_audit import audit_products
from termsieve.operators.counting import Counts, count_terms, leave_each_fold_out
from termsieve.operators.documents import FOLDS, with_fold
from termsieve.operators.selection import (
    DEFAULT_TOP_K,
    merge_lists,
    build_indexed_dictionary,
    select,
)
from termsieve.sources.scratch import materialize, scratch_path, store
from termsieve.sources.tables import load_documents, load_reviews, load_stopwords

HELD_OUT = "fold = 0"


def _train_single_model(reviews: DataFrame, stopwords: DataFrame, k: int) -> NaiveBayes:
    """Select terms and train a single model (ID 0) on labelled reviews."""
    reviews = reviews.withColumn("model", lit(0))
    counts = count_terms(reviews, stopwords, within=["model"]).materialized()
    return NaiveBayes.train(counts, select(counts, k))


def naive_bayes_predictions(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    output: str | None = None,
) -> DataFrame:
    """Select terms and train on 80% of the labelled reviews, then predict on all of them.

    The model is saved to ``output`` if provided.
    """
    training = with_fold(load_reviews(spark, data_dir)).filter(f"NOT {HELD_OUT}")
    model = _train_single_model(training, load_stopwords(spark, data_dir), k)
    if output:
        model.save(output)
    predictions = model.predict(with_fold(load_documents(spark, data_dir)), lit(0))
    return predictions.selectExpr(
        "review_id", f"{HELD_OUT} AS held_out", "category", "predicted", "log_score"
    )


def fill_missing_categories(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    output: str | None = None,
) -> DataFrame:
    """Train on all labelled reviews and predict a category for each unlabelled review.

    Writes ``model`` and ``proposals`` under ``output``. Existing labels are not modified.
    """
    path = output or scratch_path(spark, "proposals")
    stopwords = load_stopwords(spark, data_dir)
    _train_single_model(load_reviews(spark, data_dir), stopwords, k).save(
        f"{path}/model"
    )
    model = NaiveBayes.load(spark, f"{path}/model")
    predictions = model.predict(load_reviews(spark, data_dir, labelled=False), lit(0))
    predictions = predictions.select(
        "review_id", "predicted", "probability", "known_terms"
    )
    return store(predictions, f"{path}/proposals")


def misfiled_products(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Detect miscategorized products by classifying each product's combined reviews.

    ``filed_as`` is the most common category among a product's reviews. ``reads_as`` is predicted by
    naive Bayes trained on all other reviews, with near ties resolved to ``filed_as``. ``margin`` is
    the difference between their log scores, or null if ``filed_as`` has no other reviews.
    """
    reviews = load_reviews(spark, data_dir, "product_id")
    top_terms = select(count_terms(reviews, load_stopwords(spark, data_dir)), k)
    return audit_products(reviews, materialize(merge_lists(top_terms).select("term")))


def _accuracy_by_model(predictions: DataFrame) -> DataFrame:
    """Return ``(model, tested, correct, macro_f1)``, averaging F1 over ground-truth categories."""
    unpivot_expr = "stack(2, category, count, 0L, predicted, 0L, count) AS (name, labelled, chosen)"
    return (
        predictions.groupBy("model", "category", "predicted")
        .count()
        .selectExpr("model", "category <=> predicted AS is_right", unpivot_expr)
        .groupBy("model", "name")
        .agg(
            expr("sum(labelled) AS labelled"),
            expr("sum(chosen) AS chosen"),
            expr("sum(if(is_right, labelled, 0L)) AS correct"),
        )
        .filter("labelled > 0")
        .groupBy("model")
        .agg(
            expr("sum(labelled) AS tested"),
            expr("sum(correct) AS correct"),
            expr("avg(2 * correct / (labelled + chosen)) AS macro_f1"),
        )
    )


def _cross_validate(
    spark: SparkSession, data_dir: str, lengths: Sequence[int]
) -> tuple[NaiveBayes, DataFrame]:
    """Return one model per fold and ``k`` in ``lengths``, along with out-of-fold predictions.

    Model IDs are ``FOLDS * k + fold``. One pass over the text computes the counts for all models,
    and a second pass evaluates them.
    """
    reviews = with_fold(load_reviews(spark, data_dir))
    fold_counts = count_terms(reviews, load_stopwords(spark, data_dir), within=["fold"])
    training = leave_each_fold_out(fold_counts, range(FOLDS)).materialized()

    model_ids = explode(array(*(FOLDS * k + col("fold") for k in set(lengths))))
    pairs, sizes, ranked = (
        df.withColumn("model", model_ids)
        for df in (training.pairs, training.sizes, select(training, max(lengths)))
    )
    models = NaiveBayes.train(
        Counts(pairs, sizes), ranked.filter(f"term_rank <= model div {FOLDS}")
    )
    return models, models.predict(with_fold(load_documents(spark, data_dir)), model_ids)


def cross_validate_selection_size(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (10, 25, 75, 200)
) -> DataFrame:
    """Jointly cross-validate term selection and the classifier over five folds for each ``k``."""
    models, predictions = _cross_validate(spark, data_dir, lengths)
    dictionary_sizes = models.categories.select("model", "dictionary_size").distinct()
    return (
        _accuracy_by_model(predictions)
        .join(dictionary_sizes, "model", "left")
        .selectExpr(
            f"int(model div {FOLDS}) AS k",
            f"model % {FOLDS} AS fold",
            "coalesce(dictionary_size, 0L) AS dictionary_size",
            "tested",
            "correct",
            "macro_f1",
        )
    )


def category_confusion(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute the cross-validated confusion matrix for a classifier on the selected terms.

    Returns one row per ``(category, predicted)`` pair, with its ``share`` of the actual category.
    """
    _, predictions = _cross_validate(spark, data_dir, [k])
    cells = predictions.groupBy("category", "predicted").agg(
        expr("count(*) AS reviews")
    )
    return cells.selectExpr(
        "*", "reviews / sum(reviews) OVER (PARTITION BY category) AS share"
    )


def linear_category_classifier(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    strengths: Sequence[float] = SMOOTHING_STRENGTHS,
    output: str | None = None,
) -> DataFrame:
    """Select terms, tune and train a linear model on 80% of the reviews, then predict on all."""
    reviews = with_fold(load_reviews(spark, data_dir))
    counts = count_terms(
        reviews.filter(f"NOT {HELD_OUT}"), load_stopwords(spark, data_dir)
    )
    dictionary = with_idf(build_indexed_dictionary(select(counts, k)))
    vectors = weigh_terms(reviews, dictionary).withColumnRenamed("weights", "values")
    vectors = materialize(vectors.drop("tfs"))

    path = output or scratch_path(spark, "linear")
    LinearClassifier.train(
        vectors.filter(f"NOT {HELD_OUT}"), dictionary, path, strengths
    )
    predictions = LinearClassifier.load(spark, path).predict(vectors)
    return predictions.selectExpr(
        "review_id", f"{HELD_OUT} AS held_out", "category", "predicted"
    )
