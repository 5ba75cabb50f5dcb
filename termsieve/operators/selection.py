"""Select the top terms per category and merge them into a dictionary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from termsieve.functions.text import DELIMITERS, MIN_TERM_LENGTH, distinct_terms
from termsieve.operators.counting import Counts, count_terms
from termsieve.operators.documents import filter_labelled, project_documents
from termsieve.operators.ranking import number_rows, top_k
from termsieve.operators.scoring import score_pairs
from termsieve.sources.stopwords import parse_stopwords

DEFAULT_TOP_K = 75


def ranking_order() -> list[Column | str]:
    """Return the ranking sort keys: unrounded score descending, then term in code-point order."""
    return [desc("chi2"), "term"]


def rank_terms(
    scores: DataFrame, k: int = DEFAULT_TOP_K, group_cols: Sequence[str] = ("category",)
) -> DataFrame:
    """Return the top terms per group with ``term_rank``, at most ``k`` even if scores tie."""
    return top_k(scores, group_cols, ranking_order(), k, "term_rank")


def select(
    counts: Counts, k: int = DEFAULT_TOP_K, many_labels: bool = False
) -> DataFrame:
    """Score the counts and keep the top ``k`` terms per corpus and category."""
    return rank_terms(score_pairs(counts, many_labels), k, [*counts.within, "category"])


def merge_lists(top_terms: DataFrame) -> DataFrame:
    """Merge the selected terms into a ``(term, n_categories, max_chi2, f_t, n)`` dictionary."""
    return top_terms.groupBy("term", "f_t", "n").agg(
        expr("count(*) AS n_categories"), expr("max(chi2) AS max_chi2")
    )


def build_indexed_dictionary(top_terms: DataFrame) -> DataFrame:
    """Return the materialized dictionary with a zero-based ``term_index`` in code-point order."""
    return number_rows(merge_lists(top_terms), ["term"], "term_index", start=0)


def select_terms(
    table: DataFrame,
    text: str,
    label: str,
    *,
    k: int = DEFAULT_TOP_K,
    stopwords: DataFrame | Sequence[str] | None = None,
    min_length: int = MIN_TERM_LENGTH,
    delimiters: str = DELIMITERS,
    many_labels: bool = False,
) -> DataFrame:
    """Select the ``k`` terms in the ``text`` column that best distinguish each ``label`` value.

    Each labelled row is one document. ``stopwords`` is a list of words or a single-column
    DataFrame. ``delimiters`` is the body of a Java character class. Set ``many_labels`` if label
    cardinality grows with the table. Returns ``(category, term, term_rank, a, f_t, chi2)``.
    """
    if stopwords is not None:
        if not isinstance(stopwords, DataFrame):
            stopwords = table.sparkSession.createDataFrame(list(stopwords), "string")
        stopwords = parse_stopwords(stopwords.toDF("line"))
    documents = filter_labelled(project_documents(table, text, label))
    counts = count_terms(
        documents, stopwords, terms=distinct_terms("text", min_length, delimiters)
    )
    top_terms = select(counts, k, many_labels)
    return top_terms.select("category", "term", "term_rank", "a", "f_t", "chi2")
