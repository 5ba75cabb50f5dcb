"""Alternatives to the one-versus-rest ranking that select terms from the same counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull

from termsieve.functions.tails import fisher_p_value
from termsieve.operators.contrasts import select_pairwise_contrasts, select_underused
from termsieve.operators.joins import join_skewed
from termsieve.operators.permutation import permutation_max_scores
from termsieve.operators.ranking import number_rows, top_k
from termsieve.operators.scoring import (
    global_chi_square,
    information_gain,
    log_odds_ratio,
    score_pairs,
)
from termsieve.operators.selection import DEFAULT_TOP_K, merge_lists, rank_terms, select
from termsieve.operators.significance import filter_by_fdr
from termsieve.plans.corpus import review_counts
from termsieve.sources.scratch import materialize
from termsieve.sources.tables import load_documents, load_stopwords

PAIR = ["category", "term"]


def _materialize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(score_pairs(review_counts(spark, data_dir)))


def category_pair_contrast(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` terms that distinguish each category from each other category."""
    contrasts = select_pairwise_contrasts(review_counts(spark, data_dir), k)
    return contrasts.select("category", "rival", "term", "term_rank", "a", "b", "chi2")


def underused_terms(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each category's most underrepresented terms, including those with a zero count."""
    return select_underused(review_counts(spark, data_dir), k).selectExpr(
        *PAIR, "term_rank", "a", "double(f_t) * n_c / n AS expected", "chi2"
    )


def significant_terms(
    spark: SparkSession, data_dir: str, rate: float = 0.05
) -> DataFrame:
    """Return the (category, term) pairs significant at false discovery ``rate`` over all tests."""
    return filter_by_fdr(_materialize_scores(spark, data_dir), rate).selectExpr(
        "term", "category", "chi2", "p_value", "q_value", "excess > 0 AS is_overused"
    )


def rare_term_exact_test(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run Fisher's exact test where the expected count is too small for chi-square (below 5)."""
    scores = _materialize_scores(spark, data_dir)
    selected_terms = materialize(rank_terms(scores, k).select(*PAIR, "term_rank"))
    rare_pairs = scores.filter("double(f_t) * n_c < 5D * n")
    count_cols = ["a", "f_t", "n_c", "n"]
    p_values = (
        rare_pairs.groupBy(count_cols)
        .count()
        .withColumn("p_value", fisher_p_value(*count_cols))
    )
    return (
        join_skewed(rare_pairs, materialize(p_values), count_cols, "count", "term")
        .join(selected_terms, PAIR, "left")
        .withColumn("is_selected", isnotnull("term_rank"))
        .select("term", "category", "a", "f_t", "p_value", "is_selected")
    )


def global_chi_square_selection(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select one vocabulary by chi-square over all categories, sized like the merged dictionary."""
    scores = _materialize_scores(spark, data_dir)
    dictionary = materialize(
        merge_lists(rank_terms(scores, k)).select("term", "n_categories")
    )
    # Floating-point sums depend on summation order, so round to keep the ranks deterministic.
    sort_cols = [F.round("chi2", 6).desc(), "term"]
    return (
        number_rows(global_chi_square(scores), sort_cols, "term_rank")
        .filter(col("term_rank") <= dictionary.count())
        .join(dictionary, "term", "left")
        .selectExpr(
            "term", "term_rank", "chi2", "n_categories IS NOT NULL AS in_dictionary"
        )
    )


def _join_chi_square_rank(
    selected_terms: DataFrame, scores: DataFrame, k: int
) -> DataFrame:
    chi2_ranks = rank_terms(scores, k).selectExpr(*PAIR, "term_rank AS chi2_rank")
    return selected_terms.join(chi2_ranks, PAIR, "left")


def information_gain_terms(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` terms per category by information gain, with their chi-square rank."""
    scores = _materialize_scores(spark, data_dir)
    sort_cols = [expr("round(n * gain, 6)").desc(), "term"]
    selected_terms = top_k(
        information_gain(scores), ["category"], sort_cols, k, "term_rank"
    )
    return _join_chi_square_rank(
        selected_terms.select(*PAIR, "term_rank", "gain"), scores, k
    )


def odds_ratio_terms(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, std_errors: float = 1.96
) -> DataFrame:
    """Return the top ``k`` terms per category by the log odds ratio's lower confidence bound.

    Chi-square favours common terms, and the raw odds ratio favours rare, noisy ones. The lower
    bound selects terms that are strongly associated with the category and have enough support.
    """
    scores = _materialize_scores(spark, data_dir)
    bound = col("log_odds") - std_errors * col("std_error")
    candidates = (
        log_odds_ratio(scores)
        .withColumn("lower_bound", bound)
        .filter("lower_bound > 0")
    )
    ranked = top_k(
        candidates, ["category"], [desc("lower_bound"), "term"], k, "term_rank"
    )
    ranked = ranked.select(*PAIR, "term_rank", "a", "log_odds", "lower_bound")
    return _join_chi_square_rank(ranked, scores, k)


def permutation_score_thresholds(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    shuffles: int = 99,
    level: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Flag the selected terms whose score exceeds their category's permutation test threshold.

    The labels are permuted ``shuffles`` times, recording each category's maximum score each time.
    ``threshold`` is the score a term must exceed for its ``p_value``, adjusted for multiple
    testing across the whole vocabulary, to be at most ``level`` (Westfall and Young, 1993).
    """
    threshold_rank = int(level * (shuffles + 1) + 1e-9)
    if not 1 <= threshold_rank <= shuffles:
        raise ValueError(f"{shuffles} shuffles cannot test at level {level}")
    counts = review_counts(spark, data_dir).materialized()
    documents = load_documents(spark, data_dir, "row_key")
    max_scores = (
        permutation_max_scores(
            documents, load_stopwords(spark, data_dir), counts, shuffles, seed
        )
        .groupBy("category")
        .agg(expr("sort_array(collect_list(max_chi2), false) AS maxima"))
    )
    return (
        select(counts, k)
        .join(max_scores, "category", "left")
        .withColumn("maxima", expr("coalesce(maxima, array())"))
        .withColumn(
            "threshold", expr(f"coalesce(get(maxima, {threshold_rank - 1}), 0D)")
        )
        .selectExpr(
            *PAIR,
            "term_rank",
            "chi2",
            "threshold",
            f"if(chi2 > 0, (1 + size(filter(maxima, m -> m >= chi2))) / {shuffles + 1}, 1D)"
            " AS p_value",
            "chi2 > threshold AS exceeds_chance",
        )
    )
