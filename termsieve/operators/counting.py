"""Document counts, from which every score is computed.

``n`` counts all documents, ``n_c`` those in a category, ``f_t`` those that contain a term, and
``a`` those in the category that contain the term.

Counts have two representations. :class:`Counts` is the input to scoring. A *count table*
``(kind, term, category, doc_count)`` is used for storage and merging: kind ``t`` holds ``a``, kind
``c`` holds ``n_c`` and kind ``n`` holds ``n``, with ``''`` in the key columns that do not apply.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, expr, inline, lit, when

from termsieve.functions.text import distinct_terms
from termsieve.operators.documents import (
    DOCUMENT_MARKER,
    explode_terms,
    remove_stopwords,
)
from termsieve.sources.scratch import materialize

COUNT_KEY = ["kind", "term", "category"]


@dataclass(frozen=True)
class Counts:
    """The counts of one corpus, or of one corpus for each value of the ``within`` columns.

    ``pairs`` is ``(*within, category, term, a)`` and ``sizes`` is ``(*within, category, n_c, n)``.
    """

    pairs: DataFrame
    sizes: DataFrame
    within: tuple[str, ...] = ()

    def materialized(self) -> "Counts":
        """Return a materialized copy of the counts, for jobs that reuse them."""
        return Counts(materialize(self.pairs), materialize(self.sizes), self.within)


def count_by_category(documents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return category sizes as ``(*within, category, n_c)``, including documents without terms."""
    return documents.groupBy(*within, "category").agg(expr("count(*) AS n_c"))


def count_documents(sizes: DataFrame) -> DataFrame:
    """Sum the category sizes into a single row ``(n)``."""
    return sizes.selectExpr("coalesce(sum(n_c), 0L) AS n")


def attach_corpus_size(sizes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the corpus size to each category row as column ``n``."""
    if within:
        return sizes.withColumn("n", F.sum("n_c").over(Window.partitionBy(*within)))
    return sizes.withColumn("n", count_documents(sizes).scalar())


def count_term_category(postings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``(*within, category, term, a)`` for the observed pairs.

    With map-side partial aggregation, a frequent term costs one shuffled row per task.
    """
    return postings.groupBy(*within, "category", "term").agg(expr("count(*) AS a"))


def count_by_term(pairs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate pair counts into the vocabulary ``(*within, term, f_t, n_categories)``."""
    return pairs.groupBy(*within, "term").agg(
        expr("sum(a) AS f_t"), expr("count(*) AS n_categories")
    )


def count_terms(
    documents: DataFrame,
    stopwords: DataFrame | None = None,
    within: Sequence[str] = (),
    terms: Column | str | None = None,
) -> Counts:
    """Count labelled documents in columnar storage, where a second scan of the labels is cheap."""
    pairs = count_term_category(explode_terms(documents, terms), within)
    sizes = attach_corpus_size(count_by_category(documents, within), within)
    return Counts(remove_stopwords(pairs, stopwords), sizes, tuple(within))


def count_table(
    documents: DataFrame, stopwords: DataFrame | None = None, weight: str | None = None
) -> DataFrame:
    """Build the count table of labelled documents in one pass and one shuffle.

    The optional ``weight`` column sets how many times each document counts; -1 retracts it.
    """
    is_corpus = col("term").isNull()
    is_category = col("term") == DOCUMENT_MARKER
    terms = concat(distinct_terms(), array(lit(DOCUMENT_MARKER), lit(None)))
    counts = (
        explode_terms(documents, terms)
        .withColumn("category", when(is_corpus, "").otherwise(col("category")))
        .groupBy("term", "category")
        .agg((F.sum(weight) if weight else count("*")).alias("doc_count"))
    )
    return remove_stopwords(counts, stopwords).select(
        when(is_corpus, "n").when(is_category, "c").otherwise("t").alias("kind"),
        expr("coalesce(term, '') AS term"),
        "category",
        "doc_count",
    )


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Merge count tables by key, summing ``doc_count`` and any other non-key columns."""
    combined = reduce(DataFrame.unionByName, tables)
    totals = [
        F.sum(name).alias(name) for name in combined.columns if name not in COUNT_KEY
    ]
    return combined.groupBy(*COUNT_KEY).agg(*totals)


def counts_from_table(table: DataFrame, totals: DataFrame | None = None) -> Counts:
    """Convert a count table to :class:`Counts`, reading sizes from ``totals`` if provided."""
    totals = table if totals is None else totals
    corpus_size = totals.filter("kind = 'n'").selectExpr("coalesce(sum(doc_count), 0L)")
    sizes = totals.filter("kind = 'c'").selectExpr("category", "doc_count AS n_c")
    pairs = table.filter("kind = 't'").selectExpr("category", "term", "doc_count AS a")
    return Counts(pairs, sizes.withColumn("n", corpus_size.scalar()))


def relabel(
    counts: Counts,
    mapping: Callable[[DataFrame], DataFrame],
    within: Sequence[str] = (),
) -> Counts:
    """Re-aggregate the counts by the ``category`` and ``within`` columns that ``mapping`` assigns.

    Each document has one category, so the counts of merged categories are additive.
    """
    pairs = (
        mapping(counts.pairs)
        .groupBy(*within, "category", "term")
        .agg(expr("sum(a) AS a"))
    )
    sizes = (
        mapping(counts.sizes).groupBy(*within, "category").agg(expr("sum(n_c) AS n_c"))
    )
    return Counts(pairs, attach_corpus_size(sizes, within), tuple(within))


def leave_each_fold_out(counts: Counts, folds: Sequence[int]) -> Counts:
    """Convert per-``fold`` counts into out-of-fold counts for each of ``folds``.

    Out-of-fold counts are the total minus the fold's own, so no text is rescanned.
    """

    def sum_out_of_fold(table: DataFrame, keys: list[str], count_col: str) -> DataFrame:
        fold_structs = ", ".join(
            f"struct({fold} AS fold, sum(if(fold = {fold}, 0L, {count_col})) AS {count_col})"
            for fold in folds
        )
        return (
            table.groupBy(*keys)
            .agg(expr(f"array({fold_structs}) AS remainders"))
            .select(*keys, inline("remainders"))
            .filter(f"{count_col} > 0")
        )

    sizes = attach_corpus_size(
        sum_out_of_fold(counts.sizes, ["category"], "n_c"), ["fold"]
    )
    return Counts(
        sum_out_of_fold(counts.pairs, ["category", "term"], "a"), sizes, ("fold",)
    )
