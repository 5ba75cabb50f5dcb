"""One-vs-rest scoring of term-category pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from termsieve.functions import precise
from termsieve.operators.counting import Counts, count_by_term
from termsieve.operators.joins import join_skewed_split, join_skewed
from termsieve.sources.scratch import materialize

_CATEGORY_SALTS = 32
_DECIMAL_EXCESS = "CAST(a AS decimal(18)) * n - CAST(f_t AS decimal(18)) * n_c"

# SQL expression returning -1, 0 or 1 when ``a`` is below, at or above its expected count. Decimal
# arithmetic is slow, so it is only used for corpora large enough to overflow 64-bit products.
EXCESS_SIGN = f"if(n < 3e9, sign(a * n - f_t * n_c), sign({_DECIMAL_EXCESS}))"


def attach_term_total(pairs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``f_t`` to each pair. Each window partition has at most one row per category."""
    return pairs.withColumn("f_t", F.sum("a").over(Window.partitionBy("term", *within)))


def attach_category_size(
    pairs: DataFrame, sizes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_c`` and ``n`` to each pair, dropping pairs whose category is not in ``sizes``.

    The join is salted by term to avoid skew on large categories, even when Spark does not broadcast
    ``sizes``. Intended for labels whose cardinality does not grow with the corpus.
    """
    salted = pairs.selectExpr("*", f"pmod(hash(term), {_CATEGORY_SALTS}) AS salt")
    replicated = sizes.selectExpr(
        "*", f"explode(sequence(0, {_CATEGORY_SALTS - 1})) AS salt"
    )
    return salted.join(replicated, [*within, "category", "salt"]).drop("salt")


def attach_margins(counts: Counts, many_labels: bool = False) -> DataFrame:
    """Return the pairs with their marginal totals: ``(*within, category, term, a, f_t, n_c, n)``.

    Set ``many_labels`` if label cardinality grows with the corpus (e.g. product IDs). This avoids
    shuffling all labels of one term, or all terms of one label, to a single task.
    """
    within = list(counts.within)
    if not many_labels:
        return attach_category_size(
            attach_term_total(counts.pairs, within), counts.sizes, within
        )
    counts = counts.materialized()
    vocabulary = materialize(count_by_term(counts.pairs, within))
    pairs = join_skewed_split(
        counts.pairs, vocabulary, [*within, "term"], "n_categories"
    )
    pairs = join_skewed(pairs, counts.sizes, [*within, "category"], "n_c", "term")
    return pairs.drop("n_categories")


def filter_degenerate(margins: DataFrame) -> DataFrame:
    """Keep the pairs whose score has a positive denominator.

    This drops terms that occur in every document, and all rows if there is only one category.
    """
    return margins.filter("double(f_t) * (n - f_t) * n_c * (n - n_c) > 0")


def contingency_table(margins: DataFrame) -> DataFrame:
    """Add the remaining cells: ``b`` (term only), ``c`` (category only) and ``d`` (neither)."""
    return margins.selectExpr(
        "*", "f_t - a AS b", "n_c - a AS c", "n - n_c - f_t + a AS d"
    )


def chi_square(margins: DataFrame) -> DataFrame:
    """Add ``excess = a n - f_t n_c`` and ``chi2 = n excess^2 / (f_t (n - f_t) n_c (n - n_c))``.

    ``excess`` is positive when the term is overrepresented in the category. ``chi2`` is computed to
    about 30 digits and rounded once, as if with arbitrary-precision integers. Mathematically equal
    scores therefore give equal doubles, so ties are broken by term rather than by rounding error.
    """
    input_cols = margins.columns
    # Non-nullable operands let codegen skip the null check on each operation.
    counts = [
        f"coalesce(double({name}), 0D) AS _{name}" for name in ("a", "f_t", "n_c", "n")
    ]
    steps = [
        counts,
        [
            *precise.exact_product("_observed", "_a", "_n"),
            *precise.exact_product("_expected", "_f_t", "_n_c"),
            *precise.exact_product("_term_spread", "_f_t", "(_n - _f_t)"),
            *precise.exact_product("_label_spread", "_n_c", "(_n - _n_c)"),
        ],
        [
            *precise.subtract("excess", "_observed", "_expected"),
            *precise.multiply("_denominator", "_term_spread", "_label_spread"),
        ],
        precise.multiply("_square", "excess", "excess"),
        precise.scale("_numerator", "_square", "_n"),
    ]
    for step in steps:
        margins = margins.selectExpr("*", *step)
    score = precise.divide("chi2", "_numerator", "_denominator")
    return margins.selectExpr(*input_cols, "excess", score)


def score_pairs(counts: Counts, many_labels: bool = False) -> DataFrame:
    """Return every non-degenerate pair with its four counts, ``excess`` and ``chi2``."""
    return chi_square(filter_degenerate(attach_margins(counts, many_labels)))


def score_against_baseline(cells: DataFrame) -> DataFrame:
    """Score the rate ``a / n_c`` against the baseline ``b / n_rival``, keeping rows above it."""
    margins = cells.withColumns({"f_t": expr("a + b"), "n": expr("n_c + n_rival")})
    return chi_square(filter_degenerate(margins).filter(f"{EXCESS_SIGN} > 0"))


def information_gain(scores: DataFrame) -> DataFrame:
    """Add ``gain``: the mutual information, in bits, of term presence and category membership.

    Each cell deviates from its expected count by ``excess / n``. Applying ``log1p`` to the relative
    deviation preserves precision for gains near zero, which a plain logarithm would lose.
    """
    cells = [
        ("a", "f_t", "n_c", "excess"),
        ("b", "f_t", "n - n_c", "-excess"),
        ("c", "n - f_t", "n_c", "-excess"),
        ("d", "n - f_t", "n - n_c", "excess"),
    ]
    nats = " + ".join(
        f"if({cell} = 0, 0D, {cell} * log1p({deviation} / (double({row_total}) * ({col_total}))))"
        for cell, row_total, col_total, deviation in cells
    )
    return contingency_table(scores).selectExpr(
        "*", f"greatest(0D, {nats}) / ln(2) / n AS gain"
    )


def log_odds_ratio(margins: DataFrame) -> DataFrame:
    """Add the term's ``log_odds`` ratio, inside versus outside the category, and its ``std_error``.

    Adding 0.5 to every cell (Haldane-Anscombe correction) keeps both finite when a cell is zero.
    """
    return contingency_table(margins).selectExpr(
        "*",
        "ln((a + 0.5D) * (d + 0.5D) / ((b + 0.5D) * (c + 0.5D))) AS log_odds",
        "sqrt(1 / (a + 0.5D) + 1 / (b + 0.5D) + 1 / (c + 0.5D) + 1 / (d + 0.5D)) AS std_error",
    )


def global_chi_square(scores: DataFrame) -> DataFrame:
    """Return ``(term, chi2)``: Pearson's chi-square statistic per term across all categories.

    A category without the term contributes ``f_t^2 n_c`` to the sum, so these categories are
    accounted for by their combined size, without generating zero-count rows.
    """
    return (
        scores.groupBy("term", "f_t", "n")
        .agg(
            expr("sum(excess * excess / n_c) AS observed"),
            expr("sum(n_c) AS n_observed"),
        )
        .selectExpr(
            "term",
            "(observed + double(f_t) * f_t * (n - n_observed)) / (double(f_t) * (n - f_t)) AS chi2",
        )
    )


def unevenness(margins: DataFrame) -> DataFrame:
    """Return ``(term, f_t, unevenness)``, comparing each term's distribution with the corpus's.

    The metric is the total variation distance between the two category distributions, from 0 to 1.
    It is summed in integer arithmetic so that equal distances give equal doubles.
    """
    return (
        margins.groupBy("term", "f_t", "n")
        .agg(
            expr(f"sum(abs({_DECIMAL_EXCESS})) AS observed"),
            expr("sum(n_c) AS n_observed"),
        )
        .selectExpr(
            "*", "observed + CAST(f_t AS decimal(18)) * (n - n_observed) AS gap"
        )
        .selectExpr(
            "term",
            "f_t",
            "(gap div f_t + double(gap % f_t) / f_t) / 2 / n AS unevenness",
        )
    )
