"""Jobs that identify similar, hard-to-distinguish categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termsieve.operators.contrasts import category_pairs, number_categories
from termsieve.operators.merge_tree import merge_tree
from termsieve.operators.profiles import correspondence_axes, profile_gram_matrix
from termsieve.operators.selection import DEFAULT_TOP_K, select
from termsieve.plans.corpus import review_counts
from termsieve.sources.scratch import materialize


def category_similarity(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute vocabulary overlap, selected-term overlap and cosine similarity per category pair."""
    counts = review_counts(spark, data_dir).materialized()
    norms = counts.pairs.groupBy("category").agg(
        expr("sqrt(sum(double(a) * a)) AS length")
    )
    categories = number_categories(counts.sizes.join(norms, "category", "left"))

    def compute_gram(pairs: DataFrame) -> DataFrame:
        return profile_gram_matrix(
            pairs.join(categories, "category").withColumnRenamed("a", "value")
        )

    overlap = compute_gram(counts.pairs).selectExpr(
        "i", "j", "together AS shared_terms", "dot"
    )
    top_terms = compute_gram(select(counts, k)).selectExpr(
        "i", "j", "together AS shared_selected"
    )
    return (
        category_pairs(categories)
        .withColumnsRenamed({"category_no_a": "i", "category_no_b": "j"})
        .join(overlap, ["i", "j"], "left")
        .join(top_terms, ["i", "j"], "left")
        .fillna(0, ["shared_terms", "shared_selected", "dot"])
        .selectExpr(
            "category_a",
            "category_b",
            "shared_terms",
            "shared_selected",
            "dot / (length_a * length_b) AS cosine",
        )
    )


def category_correspondence_map(
    spark: SparkSession, data_dir: str, axes: int = 2
) -> DataFrame:
    """Project categories onto the principal axes of a term-category correspondence analysis."""
    return correspondence_axes(materialize(review_counts(spark, data_dir).pairs), axes)


def category_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster categories hierarchically, merging the two groups most similar in term usage first.

    Returns one row per merge, with the resulting loss in the full table's chi-square statistic.
    """
    return merge_tree(materialize(review_counts(spark, data_dir).pairs))
