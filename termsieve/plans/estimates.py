"""Low-cost approximate corpus statistics based on sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, expr, inline, lit, percentile_approx

from termsieve.operators.counting import (
    Counts,
    attach_corpus_size,
    count_by_category,
    count_terms,
)
from termsieve.operators.sampling import stratified_sample
from termsieve.operators.scoring import score_pairs
from termsieve.operators.selection import DEFAULT_TOP_K, select
from termsieve.operators.sketches import (
    CountMin,
    estimate_vocabularies,
    frequent_terms,
    vocabulary_sketches,
)
from termsieve.plans.corpus import review_counts, review_postings
from termsieve.sources.scratch import materialize, scratch_path, store
from termsieve.sources.tables import load_documents, load_stopwords

QUANTILE_ACCURACY = 10_000


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the vocabulary size per category and for the whole corpus (category ``''``).

    The sketches are written to ``output`` so they can be merged with sketches from other runs.
    """
    sketches = vocabulary_sketches(review_postings(spark, data_dir))
    return estimate_vocabularies(
        store(sketches, output or scratch_path(spark, "vocabularies"))
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, share: float = 0.02, error: float = 0.005
) -> DataFrame:
    """Estimate each category's most frequent terms, using memory independent of vocabulary size."""
    terms = frequent_terms(review_postings(spark, data_dir), share, error)
    return terms.select("category", "term", "n_c", "approx_docs")


def approx_term_counts(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    output: str | None = None,
) -> DataFrame:
    """Write a count-min sketch of all document frequencies and query it for the dictionary terms.

    The sketch is additive over postings. These are already aggregated for the dictionary, so the
    sketch is built from the aggregated counts to avoid a second pass over the text.
    """
    counts = review_counts(spark, data_dir).materialized()
    count_min = CountMin()
    sketch = count_min.summarize(counts.pairs, weight="a")
    sketch = store(sketch, output or scratch_path(spark, "count-min"))
    return count_min.estimate(sketch, select(counts, k))


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate score quantiles per category, for choosing a threshold without sorting all pairs."""
    fractions = [level / 1000 for level in per_mille]
    return (
        score_pairs(review_counts(spark, data_dir))
        .groupBy("category")
        .agg(
            expr("count(*) AS n_scores"),
            percentile_approx("chi2", fractions, QUANTILE_ACCURACY).alias("quantiles"),
        )
        .select(
            "*",
            inline(arrays_zip(lit(list(per_mille)), "quantiles")).alias(
                "per_mille", "value"
            ),
        )
        .selectExpr("category", "per_mille", "n_scores", "value AS approx_chi2")
    )


def sampled_top_terms(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    one_in: int = 10,
    at_least: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Estimate the top terms from a stratified sample of ``1 / one_in`` of each category.

    Each category contributes a minimum of ``at_least`` documents, or all of them if it has fewer.
    Only the sampled documents are tokenized.
    """
    documents = load_documents(spark, data_dir, "row_key")
    size_expr = f"least(n_c, greatest((n_c + {one_in - 1}) div {one_in}, {at_least})) AS sample_docs"
    sizes = materialize(
        attach_corpus_size(count_by_category(documents)).selectExpr("*", size_expr)
    )
    sample = stratified_sample(documents, sizes, seed)
    # Decimal sums are order-independent, which keeps f_t and ties deterministic across reruns.
    scaled_count_expr = "CAST(double(a) * n_c / sample_docs AS decimal(28, 15)) AS a"
    pairs = count_terms(sample, load_stopwords(spark, data_dir)).pairs.join(
        sizes, "category"
    )
    ranked = select(
        Counts(pairs.selectExpr("category", "term", scaled_count_expr), sizes), k
    )
    return ranked.selectExpr(
        "category", "term_rank", "sample_docs", "term", "chi2 AS approx_chi2"
    )
