"""Chi-square term selection on the ``reviews`` table, and its intermediate tables.

A document is a row with a non-empty category; duplicate rows count as separate documents. Its
terms are its distinct tokens of two or more characters that are not in ``stopword_lines``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr

from termsieve.functions.text import distinct_terms
from termsieve.operators.counting import (
    Counts,
    attach_corpus_size,
    count_by_term,
    count_terms,
)
from termsieve.operators.documents import (
    DOCUMENT_MARKER,
    explode_terms,
    remove_stopwords,
    with_document_marker,
)
from termsieve.operators.ranking import number_rows
from termsieve.operators.scoring import contingency_table, score_pairs
from termsieve.operators.selection import (
    DEFAULT_TOP_K,
    build_indexed_dictionary,
    select,
)
from termsieve.sources.scratch import materialize, scratch_path, store
from termsieve.sources.tables import load_documents, load_stopwords


def review_counts(spark: SparkSession, data_dir: str) -> Counts:
    """Count review documents per (category, term) pair and per category."""
    return count_terms(load_documents(spark, data_dir), load_stopwords(spark, data_dir))


def review_lists(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    output: str | None = None,
) -> DataFrame:
    """Write each category's top ``k`` terms with their counts for downstream jobs and streams."""
    counts = review_counts(spark, data_dir)
    # Materialize the sizes to avoid computing them twice: per category and again for the total.
    counts = Counts(counts.pairs, materialize(counts.sizes))
    return store(select(counts, k), output or scratch_path(spark, "lists"))


def review_dictionary(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build the indexed dictionary with its counts, computed once for downstream jobs."""
    return build_indexed_dictionary(select(review_counts(spark, data_dir), k))


def review_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and term, plus one marker row (``is_mark``) per document."""
    postings = explode_terms(
        load_documents(spark, data_dir), with_document_marker(distinct_terms())
    )
    postings = remove_stopwords(postings, load_stopwords(spark, data_dir))
    return postings.withColumn("is_mark", col("term") == DOCUMENT_MARKER)


def review_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's sorted terms and the number of times the review occurs."""
    return (
        review_postings(spark, data_dir)
        .groupBy("review_id", "category")
        .agg(
            expr("count_if(is_mark) AS copies"),
            expr("collect_set(term) FILTER (WHERE NOT is_mark) AS held"),
        )
        .selectExpr(
            "review_id",
            "category",
            "copies",
            "array_join(sort_array(held), ' ') AS terms",
            "bigint(size(held)) AS term_count",
        )
    )


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contingency table and chi-square score of each observed (category, term) pair."""
    scores = contingency_table(score_pairs(review_counts(spark, data_dir)))
    return scores.select("term", "category", "a", "b", "c", "d", "chi2")


def top_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` terms per category by chi-square score."""
    selected_terms = select(review_counts(spark, data_dir), k)
    return selected_terms.select("category", "term", "term_rank", "a", "f_t", "chi2")


def merged_dictionary(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    output: str | None = None,
) -> DataFrame:
    """Index all selected terms in code-point order and write them as a feature vocabulary."""
    dictionary = build_indexed_dictionary(select(review_counts(spark, data_dir), k))
    return store(
        dictionary.select("term", "term_index", "n_categories", "max_chi2"),
        output or scratch_path(spark, "dictionary"),
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each category's document count, vocabulary size and number of exclusive terms."""
    # Aggregate the postings by term and by review in a single pass. A review-level row is only
    # needed when the review has no terms, i.e. all of its postings are document markers.
    term_keys = ["category", "term"]
    review_keys = ["category", "review_id"]
    aggregated = materialize(
        review_postings(spark, data_dir)
        .groupingSets([term_keys, review_keys], *term_keys, "review_id")
        .agg(
            expr("count_if(is_mark) AS documents"), expr("every(is_mark) AS only_marks")
        )
        .filter("term IS NOT NULL OR only_marks")
    )
    marker_counts = aggregated.filter("only_marks")
    sizes = marker_counts.groupBy("category").agg(
        expr("sum(documents) FILTER (WHERE term IS NOT NULL) AS n_c"),
        expr("sum(documents) FILTER (WHERE term IS NULL) AS termless_docs"),
    )
    vocabulary_stats = (
        aggregated.filter("NOT only_marks")
        .withColumn("users", count("*").over(Window.partitionBy("term")))
        .groupBy("category")
        .agg(
            expr("count(*) AS vocabulary"),
            expr("count_if(users = 1) AS exclusive_terms"),
        )
    )
    metric_cols = ["termless_docs", "vocabulary", "exclusive_terms"]
    return (
        attach_corpus_size(sizes)
        .withColumn("n_categories", sizes.selectExpr("count(*)").scalar())
        .join(vocabulary_stats, "category", "left")
        .fillna(0, metric_cols)
        .select("category", "n_c", *metric_cols, "n", "n_categories")
    )


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by document frequency."""
    vocabulary = count_by_term(review_counts(spark, data_dir).pairs)
    return number_rows(vocabulary, [desc("f_t"), "term"], "frequency_rank")
