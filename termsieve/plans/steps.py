"""Intermediate results of term selection on ``reviews``, one DataFrame per step.

Use these to debug why a term was or was not selected. Each returns the output of one operator,
and they are listed in the order in which the full job applies them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, sort_array

from termsieve.functions import text
from termsieve.operators import counting, documents, report, scoring
from termsieve.operators.ranking import number_rows
from termsieve.operators.selection import select
from termsieve.plans.corpus import review_counts, review_lists
from termsieve.sources.count_files import parse_counts
from termsieve.sources.review_files import parse_reviews
from termsieve.sources.splits import repartition_if_needed
from termsieve.sources.tables import (
    as_documents,
    load_documents,
    load_stopwords,
    read_table,
)

PAIR = ["category", "term"]


def parsed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw ``review_lines`` into documents."""
    return parse_reviews(
        repartition_if_needed(read_table(spark, data_dir, "review_lines"))
    )


def parsed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored ``count_lines`` into a count table."""
    return parse_counts(read_table(spark, data_dir, "count_lines"))


def all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's label and text, replacing null text with an empty string."""
    return as_documents(read_table(spark, data_dir, "reviews"))


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled documents; only these are counted."""
    return documents.filter_labelled(all_documents(spark, data_dir))


def lowercased_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled documents with their text lowercased."""
    return labelled_documents(spark, data_dir).withColumn(
        "text", text.lowercase_text("text")
    )


def _load_joined_tokens(
    spark: SparkSession, data_dir: str, tokens: Column
) -> DataFrame:
    joined_tokens = array_join(tokens, " ").alias("tokens")
    return load_documents(spark, data_dir).select(
        "review_id", "category", joined_tokens
    )


def all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens in their original order, joined by spaces."""
    return _load_joined_tokens(spark, data_dir, text.split_tokens("text"))


def long_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens longer than one character, joined by spaces."""
    return _load_joined_tokens(
        spark, data_dir, text.split_tokens("text", text.MIN_TERM_LENGTH)
    )


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of :func:`long_tokens`, deduplicated and sorted within each document."""
    return _load_joined_tokens(spark, data_dir, sort_array(text.distinct_terms()))


def all_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and distinct token, including stopwords."""
    return documents.explode_terms(load_documents(spark, data_dir))


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and distinct token, excluding stopwords."""
    stopwords = load_stopwords(spark, data_dir)
    return documents.remove_stopwords(all_postings(spark, data_dir), stopwords)


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each category."""
    return counting.count_by_category(labelled_documents(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled documents in the corpus."""
    return counting.count_documents(category_sizes(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents for each (category, term) pair."""
    return review_counts(spark, data_dir).pairs


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and categories that contain each term."""
    return counting.count_by_term(pair_counts(spark, data_dir))


def counts_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the count table of the current reviews with the archived ``count_lines``."""
    current = counting.count_table(
        load_documents(spark, data_dir), load_stopwords(spark, data_dir)
    )
    return counting.merge_counts(current, parsed_counts(spark, data_dir))


def pairs_with_term_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with the document frequency of its term."""
    return scoring.attach_term_total(pair_counts(spark, data_dir))


def pairs_with_category_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with the size of its category."""
    sizes = category_sizes(spark, data_dir)
    return scoring.attach_category_size(pair_counts(spark, data_dir), sizes)


def pairs_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with its marginals: document frequency, category size and corpus size."""
    return scoring.attach_margins(review_counts(spark, data_dir))


def scorable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose chi-square score is defined."""
    return scoring.filter_degenerate(pairs_with_margins(spark, data_dir))


def pair_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x2 contingency table of each scorable pair."""
    return scoring.contingency_table(scorable_pairs(spark, data_dir)).select(
        *PAIR, *"abcd"
    )


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable pair's chi-square score and whether the term is overrepresented."""
    scores = scoring.chi_square(scorable_pairs(spark, data_dir))
    return scores.selectExpr(*PAIR, "chi2", "excess > 0 AS is_overused")


def term_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's selected terms in rank order, joined by spaces."""
    ranked_lists = report.ranked_term_lists(select(review_counts(spark, data_dir)))
    return ranked_lists.selectExpr("category", "array_join(entries.term, ' ') AS terms")


def category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories, numbered in report order."""
    return number_rows(category_sizes(spark, data_dir), ["category"], "category_no")


def category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report line for each category."""
    return report.format_category_lines(select(review_counts(spark, data_dir)))


def dictionary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary line, which ends the report."""
    return report.format_dictionary_line(select(review_counts(spark, data_dir)))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report on the reviews as numbered lines."""
    lines = report.assemble_report(review_lists(spark, data_dir))
    return number_rows(lines, report.REPORT_ORDER, "line_no").select("line_no", "line")
