"""Evaluate the selected terms against the documents: coverage, examples and redundancy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, explode, expr, lit

from termsieve.operators.components import connected_components
from termsieve.operators.coverage import coverage_by_length, greedy_cover
from termsieve.operators.documents import explode_terms
from termsieve.operators.ranking import top_k
from termsieve.operators.redundancy import cooccurrence, select_without_redundancy
from termsieve.operators.scoring import attach_margins, chi_square, filter_degenerate
from termsieve.operators.selection import DEFAULT_TOP_K, rank_terms
from termsieve.plans.corpus import review_counts, review_dictionary, review_lists
from termsieve.sources.scratch import materialize
from termsieve.sources.tables import load_documents, load_stopwords


def dictionary_size_sweep(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (5, 10, 25, 75, 200)
) -> DataFrame:
    """Compute the dictionary size and document coverage for each top-k size in ``lengths``."""
    selected_terms = review_lists(spark, data_dir, max(lengths))
    return coverage_by_length(load_documents(spark, data_dir), selected_terms, lengths)


def min_frequency_sweep(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    cutoffs: Sequence[int] = (1, 2, 3, 5, 10, 25, 100),
) -> DataFrame:
    """Measure the effect of dropping terms whose document frequency is below ``min_docs``.

    For each cutoff and category, report how many stored pair counts would remain and how many
    selected terms would be lost. Dropping a term does not affect the scores of other terms.
    """
    margins = materialize(attach_margins(review_counts(spark, data_dir)))
    ranked = rank_terms(chi_square(filter_degenerate(margins)), k)
    pair_counts = margins.groupBy("category", "f_t").agg(expr("count(*) AS pairs"))
    return (
        pair_counts.unionByName(
            ranked.select("category", "f_t", "term_rank"), allowMissingColumns=True
        )
        .withColumn("min_docs", explode(lit(sorted(set(cutoffs)))))
        .groupBy("min_docs", "category")
        .agg(
            expr("sum(pairs) AS all_pairs"),
            expr(
                "coalesce(sum(pairs) FILTER (WHERE f_t >= min_docs), 0L) AS kept_pairs"
            ),
            expr("count(term_rank) FILTER (WHERE f_t < min_docs) AS lost_selected"),
            expr("min(term_rank) FILTER (WHERE f_t < min_docs) AS best_lost_rank"),
        )
    )


def term_example_reviews(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, examples: int = 3
) -> DataFrame:
    """Return the reviews with the most helpful votes for each selected (category, term) pair."""
    key_cols = ["category", "term"]
    matching_reviews = (
        explode_terms(load_documents(spark, data_dir, "helpful_votes"))
        .join(review_lists(spark, data_dir, k), key_cols, "left_semi")
        .distinct()
    )
    sort_cols = [desc_nulls_last("helpful_votes"), "review_id"]
    top_reviews = top_k(matching_reviews, key_cols, sort_cols, examples, "example_rank")
    return top_reviews.select(*key_cols, "example_rank", "review_id", "helpful_votes")


def greedy_term_cover(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, picks: int = 10
) -> DataFrame:
    """Greedily choose up to ``picks`` selected terms per category to maximize document coverage."""
    return greedy_cover(
        load_documents(spark, data_dir), review_lists(spark, data_dir, k), picks
    )


def selected_term_cooccurrence(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the document co-occurrence count and Jaccard index for pairs of dictionary terms."""
    pairs = cooccurrence(
        load_documents(spark, data_dir), review_dictionary(spark, data_dir, k)
    )
    return pairs.selectExpr(
        "term_a", "term_b", "together", "together / either AS jaccard"
    )


def term_clusters(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, min_overlap: float = 0.2
) -> DataFrame:
    """Find connected components of dictionary terms linked by Jaccard index >= ``min_overlap``."""
    dictionary = review_dictionary(spark, data_dir, k)
    pairs = cooccurrence(load_documents(spark, data_dir), dictionary)
    edges = pairs.filter(expr("together / either") >= min_overlap).select("i", "j")
    members = (
        dictionary.selectExpr("term", "term_index AS node")
        .join(connected_components(edges), "node", "left")
        .selectExpr("term", "coalesce(root, node) AS root")
    )
    clusters = members.groupBy("root").agg(
        expr("min(term) AS cluster_term"), expr("count(*) AS cluster_size")
    )
    return members.join(clusters, "root").drop("root")


def low_redundancy_terms(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, max_overlap: float = 0.5
) -> DataFrame:
    """Select top terms, skipping those with high document overlap with a higher-ranked term."""
    documents = load_documents(spark, data_dir, "row_key")
    return select_without_redundancy(
        documents, load_stopwords(spark, data_dir), k, max_overlap
    )
