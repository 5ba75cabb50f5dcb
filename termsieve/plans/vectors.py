"""TF-IDF vectorization, clustering and topic modelling of reviews over the term dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from termsieve.models.clusters import k_means
from termsieve.models.features import sparse_vector, weigh_terms, with_idf
from termsieve.models.topics import (
    category_topic_mixtures,
    fit_topics,
    materialize_training_vectors,
    topic_terms,
)
from termsieve.operators.selection import DEFAULT_TOP_K
from termsieve.plans.corpus import review_dictionary
from termsieve.sources.files import new_folder
from termsieve.sources.scratch import materialize, scratch_path
from termsieve.sources.tables import load_reviews

_CLUSTER_COLUMNS = "review_id bigint, category string, cluster_id int"
_TOPIC_COLUMNS = "topic int, kind string, name string, place bigint, weight double"


def _load_weighted_reviews(
    spark: SparkSession, data_dir: str, dictionary: DataFrame
) -> DataFrame:
    return weigh_terms(load_reviews(spark, data_dir), with_idf(dictionary))


def _non_empty_vectors(reviews: DataFrame, values: str) -> DataFrame:
    vectors = reviews.selectExpr(
        "review_id", "category", "indexes", f"{values} AS values"
    )
    return vectors.filter("size(indexes) > 0")


def tfidf_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    output: str | None = None,
) -> DataFrame:
    """Convert each labelled review to a sparse, L2-normalized TF-IDF vector over the dictionary.

    Writes the ``dictionary`` and ``vectors`` tables under ``output``. The ``features`` column of
    ``vectors`` can be passed directly to MLlib. Returns one row per stored vector entry.
    """
    output_path = output or scratch_path(spark, "tfidf")
    dictionary = review_dictionary(spark, data_dir, k)
    vectors = _load_weighted_reviews(spark, data_dir, dictionary).select(
        "review_id", "category", sparse_vector(dictionary.count()), "tfs"
    )
    with new_folder(spark, output_path) as staging_dir:
        with_idf(dictionary).write.parquet(f"{staging_dir}/dictionary")
        vectors.write.parquet(f"{staging_dir}/vectors")
    entries = "inline(arrays_zip(vector.indices, tfs, vector.values)) AS (term_index, tf, weight)"
    return (
        spark.read.parquet(f"{output_path}/vectors")
        .withColumn("vector", unwrap_udt("features"))
        .selectExpr("review_id", entries)
        .join(dictionary, "term_index")
        .selectExpr(
            "review_id", "term", "bigint(term_index) AS term_index", "tf", "weight"
        )
    )


def review_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    clusters: int = 22,
    seed: int = 0,
) -> DataFrame:
    """Cluster the reviews that contain a selected term, using k-means on their TF-IDF vectors."""
    dictionary = review_dictionary(spark, data_dir, k)
    vocab_size = dictionary.count()
    if not vocab_size:
        return spark.createDataFrame([], _CLUSTER_COLUMNS)
    vectors = materialize(
        _non_empty_vectors(
            _load_weighted_reviews(spark, data_dir, dictionary), "weights"
        )
    )
    return k_means(vectors, vocab_size, clusters, seed)


def review_topics(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    topics: int = 22,
    leading_terms: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) topic model over the selected terms.

    Returns ``(topic, kind, name, place, weight)``. Rows of kind ``term`` are a topic's top terms
    and their probabilities. Rows of kind ``category`` are a category's topic distribution,
    averaged over its reviews; its weights sum to 1 and ``place`` ranks its topics.
    """
    dictionary = review_dictionary(spark, data_dir, k)
    vocab_size = dictionary.count()
    if not vocab_size:
        return spark.createDataFrame([], _TOPIC_COLUMNS)
    reviews = _load_weighted_reviews(spark, data_dir, dictionary)
    vectors = materialize_training_vectors(_non_empty_vectors(reviews, "tfs"))
    model = fit_topics(vectors, vocab_size, topics, seed)

    def to_output_schema(df: DataFrame, kind: str) -> DataFrame:
        return df.selectExpr(
            "topic", f"'{kind}' AS kind", f"{kind} AS name", "place", "weight"
        )

    terms = to_output_schema(topic_terms(model, dictionary, leading_terms), "term")
    return terms.union(
        to_output_schema(category_topic_mixtures(model, vectors), "category")
    )
