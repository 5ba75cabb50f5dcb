"""Term selection that accounts for unobserved pairs without enumerating all of them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from termsieve.operators.counting import Counts, count_by_term
from termsieve.operators.joins import join_skewed
from termsieve.operators.ranking import number_rows
from termsieve.operators.scoring import (
    EXCESS_SIGN,
    attach_category_size,
    chi_square,
    score_against_baseline,
    filter_degenerate,
    score_pairs,
)
from termsieve.operators.selection import rank_terms
from termsieve.sources.scratch import materialize

_BLOCK = 4096
_SEEDS_PER_RANK = 3


def _explode_range(df: DataFrame, end_expr: str, output_col: str) -> DataFrame:
    """Repeat each row for the numbers 1 to ``end_expr``, in blocks spread over all partitions."""
    blocks = df.selectExpr("*", f"explode(sequence(1L, {end_expr}, {_BLOCK})) AS block")
    range_expr = f"explode(sequence(block, least(block + {_BLOCK - 1}, {end_expr}))) AS {output_col}"
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(parallelism).selectExpr(*df.columns, range_expr)


def select_underused(counts: Counts, k: int) -> DataFrame:
    """Select each category's top ``k`` terms among those it uses less than expected, or never.

    Among the terms that a category never uses, the score increases with ``f_t``. If it uses ``v``
    terms, the top ``k`` unused ones are therefore among the ``v + k`` most frequent in the corpus.
    Only those are considered, which keeps the cost linear in the observed pairs.
    """
    counts = counts.materialized()
    vocabulary = number_rows(
        count_by_term(counts.pairs), [desc("f_t"), "term"], "place"
    )
    used_counts = counts.pairs.groupBy("category").agg(expr("count(*) AS used"))
    rank_limits = counts.sizes.join(used_counts, "category", "left").selectExpr(
        "category", f"coalesce(used, 0L) + {k} AS horizon"
    )
    unused = (
        _explode_range(rank_limits, "horizon", "place")
        .join(vocabulary, "place")
        .join(counts.pairs, ["category", "term"], "left_anti")
        .selectExpr("category", "term", "0L AS a", "f_t")
    )
    observed = counts.pairs.join(vocabulary, "term").select(*unused.columns)
    marginals = filter_degenerate(
        attach_category_size(observed.union(unused), counts.sizes)
    )
    return rank_terms(chi_square(marginals.filter(f"{EXCESS_SIGN} < 0")), k)


def number_categories(sizes: DataFrame) -> DataFrame:
    """Assign each category a ``category_no`` from 1 in code-point order, and materialize."""
    return number_rows(sizes, ["category"], "category_no")


def category_pairs(categories: DataFrame) -> DataFrame:
    """Return each unordered pair of numbered categories, with column suffixes ``_a`` and ``_b``.

    The output is quadratic in size, so use it for results that need a row per pair of categories.
    """
    left, right = (
        categories.toDF(*(f"{name}_{suffix}" for name in categories.columns))
        for suffix in "ab"
    )
    right_filtered = right.filter("category_no_b > 1")
    return _explode_range(right_filtered, "category_no_b - 1", "category_no_a").join(
        left, "category_no_a"
    )


def _join_on_threshold(pairs: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Join each pair to the comparisons of its category whose ``least_a`` threshold it meets.

    The join is bucketed by the order of magnitude of ``a``, so rare terms skip high thresholds.
    """

    def magnitude(count_col: str) -> str:
        return f"length(bin(greatest({count_col}, 1L)))"

    buckets_expr = (
        f"explode(sequence({magnitude('least_a')}, {magnitude('n_c')})) AS magnitude"
    )
    return (
        pairs.withColumn("magnitude", expr(magnitude("a")))
        .join(comparisons.selectExpr("*", buckets_expr), ["category", "magnitude"])
        .filter("a >= least_a")
    )


def select_pairwise_contrasts(counts: Counts, k: int) -> DataFrame:
    """Select the ``k`` terms that best distinguish each ``category`` from each ``rival``.

    Pruning avoids scoring every term against every rival without changing the result. A few seed
    terms are scored first, and the ``k``-th best sets a threshold. A term scores highest if the
    rival never uses it, so meeting the threshold requires a minimum count ``a``, and the long tail
    of rarer terms is pruned. A pair with fewer than ``k`` ranked seed terms gets no threshold.
    """
    counts = counts.materialized()
    ordered_pairs_expr = """stack(2, category_a, n_c_a, category_b, n_c_b,
                            category_b, n_c_b, category_a, n_c_a)
                   AS (category, n_c, rival, n_rival)"""
    comparisons = materialize(
        category_pairs(number_categories(counts.sizes)).selectExpr(ordered_pairs_expr)
    )
    rival_counts = counts.pairs.selectExpr("category AS rival", "term", "a AS b")

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        joined = candidates.join(rival_counts, ["rival", "term"], "left").fillna(0, "b")
        return rank_terms(score_against_baseline(joined), k, ["category", "rival"])

    overused = score_pairs(counts).filter(f"{EXCESS_SIGN} > 0")
    seeds = rank_terms(overused, _SEEDS_PER_RANK * k).select("category", "term", "a")
    # With b = 0 the score is n a n_rival / ((n - a) n_c); solve that for a.
    min_count_expr = (
        "floor(chi2 * n * n_c / (double(n) * n_rival + chi2 * n_c)) AS least_a"
    )
    thresholds = rank_candidates(
        _join_on_threshold(seeds, comparisons.withColumn("least_a", lit(0)))
    )
    thresholds = thresholds.filter(f"term_rank = {k}").selectExpr(
        "category", "rival", min_count_expr
    )
    comparisons = materialize(
        comparisons.join(thresholds, ["category", "rival"], "left").fillna(0, "least_a")
    )
    min_thresholds = comparisons.groupBy("category", "n_c").agg(
        expr("min(least_a) AS lowest_bar")
    )
    pairs = join_skewed(
        counts.pairs, min_thresholds, ["category"], "n_c", "term"
    ).filter("a >= lowest_bar")
    return rank_candidates(
        _join_on_threshold(pairs.select("category", "term", "a"), comparisons)
    )
