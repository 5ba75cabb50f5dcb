"""Convert text tables to postings, with one row per (document, term) pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)

from termsieve.functions.text import distinct_terms
from termsieve.operators.joins import join_skewed

# Tokens are never empty, so the empty string is safe to use as a per-document sentinel. Counting it
# with the real terms gives the document count in the same pass, including documents with no terms.
DOCUMENT_MARKER = ""

FOLDS = 5
MARKER_SALT_BUCKETS = 256


def project_documents(
    df: DataFrame,
    text_col: str,
    label_col: str,
    extra_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Project a table to ``(*extra_cols, category, text)``. Null text becomes an empty string."""
    return df.select(
        *extra_cols,
        col(label_col).cast("string").alias("category"),
        coalesce(text_col, lit("")).alias("text"),
    )


def filter_labelled(documents: DataFrame) -> DataFrame:
    """Drop documents whose label is null or empty. Other labels are not normalized."""
    return documents.filter("category != ''")


def deduplicate_reviews(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``review_id``, assuming rows with the same ID are identical.

    Partial aggregation removes duplicates before the shuffle, so a heavily duplicated review does
    not cause skew. Downstream operations keyed by review reuse the partitioning.
    """
    first_values = [
        first(name).alias(name) for name in documents.columns if name != "review_id"
    ]
    return documents.groupBy("review_id").agg(*first_values)


def count_duplicates(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``(review_id, copies, kept_row, *aggregates)`` without reading the text column.

    ``copies`` counts only rows with a non-null ``row_key``; ``aggregates`` apply to all rows.
    """
    copies = expr("count(row_key) AS copies")
    kept_row = expr("min(row_key) AS kept_row")
    return documents.groupBy("review_id").agg(copies, kept_row, *aggregates)


def drop_duplicate_reviews(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """For each review listed in ``duplicates``, drop all rows except its ``kept_row``, if any.

    No text is shuffled as long as ``duplicates`` is small enough to broadcast.
    """
    joined = join_skewed(documents, duplicates, ["review_id"], "copies", "row_key")
    deduplicated = joined.filter("copies IS NULL OR row_key = kept_row")
    return deduplicated.select(documents.drop("row_key").columns)


def with_fold(documents: DataFrame) -> DataFrame:
    """Add a ``fold`` column from 0 to ``FOLDS`` - 1. Duplicates of a review get the same fold."""
    return documents.withColumn("fold", expr(f"int(pmod(review_id, {FOLDS}))"))


def with_document_marker(terms: Column | str) -> Column:
    """Append ``DOCUMENT_MARKER`` to an array of terms."""
    return concat(terms, array(lit(DOCUMENT_MARKER)))


def _default_terms(documents: DataFrame) -> Column:
    return col("terms") if "text" not in documents.columns else distinct_terms()


def explode_terms(documents: DataFrame, terms: Column | str | None = None) -> DataFrame:
    """Explode documents into postings: one ``term`` per row, plus the other document columns.

    ``terms`` is an array of each document's terms. It defaults to the distinct terms of ``text``,
    or to the ``terms`` column if the documents are already tokenized.
    """
    terms = _default_terms(documents) if terms is None else terms
    return documents.withColumn("term", explode(terms)).drop("text", "terms")


def remove_stopwords(
    df: DataFrame, stopwords: DataFrame | None, word_col: Column | None = None
) -> DataFrame:
    """Drop rows where ``word_col`` (``term`` by default) is a stopword.

    Apply this after aggregating by term. Catalyst pushes the anti join below the aggregation if the
    list is small enough to broadcast, and otherwise joins the much smaller aggregated result.
    """
    if stopwords is None:
        return df
    word_col = col("term") if word_col is None else word_col
    stopword_lookup = stopwords.selectExpr("term AS stopword")
    return df.join(stopword_lookup, word_col == col("stopword"), "left_anti")


def join_term_lookup(
    postings: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str] = ("term",),
    owner: str = "review_id",
    has_marks: bool = False,
) -> DataFrame:
    """Left-join postings to ``lookup``, salting the document markers to avoid skew.

    Markers are salted by the ``owner`` column. Set ``has_marks`` if ``lookup`` also has markers,
    which are then replicated to every salt bucket. Replication makes the lookup larger than its
    size estimate, so it is never broadcast in that case.
    """
    # A literal default would be constant-folded out of the join keys, removing the salt too.
    is_marker = col("term") == DOCUMENT_MARKER
    default_salt = octet_length("term")
    marker_salt = F.hash(owner)
    lookup_salt = default_salt
    if has_marks:
        marker_salt = pmod(marker_salt, lit(MARKER_SALT_BUCKETS))
        lookup = lookup.hint("merge")
        lookup_salt = explode(
            sequence(
                default_salt,
                when(is_marker, MARKER_SALT_BUCKETS - 1).otherwise(default_salt),
            )
        )
    salted = postings.withColumn(
        "salt", when(is_marker, marker_salt).otherwise(default_salt)
    )
    return salted.join(
        lookup.withColumn("salt", lookup_salt), [*join_keys, "salt"], "left"
    ).drop("salt")


def aggregate_per_review(
    documents: DataFrame, lookup: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the ``lookup`` rows that match each review's terms.

    Joins on ``term``, and on ``category`` if ``lookup`` has that column. Returns one row
    ``(review_id, category, copies, *aggregates)`` per review, even if nothing matches. Duplicate
    reviews produce duplicate matches, so the aggregates must be duplicate-insensitive, like ``min``
    and ``collect_set``. Only the aggregates are shuffled, never the text.
    """
    join_keys = [name for name in ("category", "term") if name in lookup.columns]
    is_marker = col("term") == DOCUMENT_MARKER
    postings = explode_terms(documents, with_document_marker(_default_terms(documents)))
    return (
        join_term_lookup(postings, lookup.withColumn("is_listed", lit(True)), join_keys)
        .filter(col("is_listed") | is_marker)
        .groupBy("review_id", "category")
        .agg(count_if(is_marker).alias("copies"), *aggregates)
    )
