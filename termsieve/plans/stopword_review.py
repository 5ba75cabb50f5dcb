"""Jobs that suggest new stopwords and audit the existing list against the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from termsieve.operators.counting import count_terms
from termsieve.operators.ranking import global_top_k
from termsieve.operators.scoring import (
    attach_margins,
    chi_square,
    filter_degenerate,
    unevenness,
)
from termsieve.operators.selection import DEFAULT_TOP_K, rank_terms
from termsieve.plans.corpus import review_counts
from termsieve.sources.scratch import materialize
from termsieve.sources.tables import load_documents, load_stopwords


def stopword_candidates(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` frequent terms whose category distribution is closest to the corpus's.

    A term is frequent if it occurs in at least 1% of the documents.
    """
    frequent = attach_margins(review_counts(spark, data_dir)).filter("100 * f_t >= n")
    candidates = global_top_k(
        unevenness(frequent), ["unevenness", "term"], k, "candidate_rank"
    )
    return candidates.select("term", "candidate_rank", "f_t", "unevenness")


def stopword_audit(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Report how each stopword would score if it were not removed.

    A stopword with ``f_t = 0`` never matches. One with ``selected_in > 0`` suppresses a
    discriminative term.
    """
    stopwords = load_stopwords(spark, data_dir)
    entries = stopwords.groupBy("term").agg(count("*").alias("times_listed"))
    margins = materialize(attach_margins(count_terms(load_documents(spark, data_dir))))
    scores = chi_square(filter_degenerate(margins))

    def agg_by_stopword(pairs: DataFrame, agg_expr: str) -> DataFrame:
        return (
            pairs.join(entries, "term", "left_semi").groupBy("term").agg(expr(agg_expr))
        )

    return (
        entries.join(agg_by_stopword(margins, "sum(a) AS f_t"), "term", "left")
        .join(agg_by_stopword(scores, "max(chi2) AS max_chi2"), "term", "left")
        .join(
            agg_by_stopword(rank_terms(scores, k), "count(*) AS selected_in"),
            "term",
            "left",
        )
        .fillna(0, ["f_t", "selected_in"])
        .withColumnRenamed("term", "stopword")
    )
