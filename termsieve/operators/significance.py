"""Selection by false discovery rate (Benjamini and Hochberg, 1995)."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from termsieve.functions.tails import chi_square_p_value
from termsieve.operators.joins import join_skewed
from termsieve.operators.ranking import running_minimum, running_total


def filter_by_fdr(scores: DataFrame, rate: float) -> DataFrame:
    """Add ``p_value`` and ``q_value`` to materialized scores and keep ``q_value <= rate``.

    The adjustment runs over distinct scores, since equal scores share p- and q-values and rare
    terms produce millions of ties. Scores with a p-value above ``rate`` are skipped: a q-value is
    never below its p-value, so they can neither be selected nor lower a selected score's q-value.
    """
    if not 0 < rate < 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    n_tests = scores.count()
    critical_value = NormalDist().inv_cdf(rate / 2) ** 2
    candidates = scores.filter(col("chi2") >= critical_value * (1 - 1e-9))

    by_score = candidates.groupBy("chi2").agg(expr("count(*) AS tests"))
    by_score = (
        running_total(by_score, [desc("chi2")], "tests", "number")
        .withColumn("p_value", chi_square_p_value("chi2"))
        .withColumn("adjusted", expr(f"p_value * ({n_tests} / number)"))
    )
    by_score = running_minimum(
        by_score, ["chi2"], "adjusted", "least_adjusted"
    ).selectExpr(
        "chi2", "tests", "p_value", "greatest(least_adjusted, p_value) AS q_value"
    )
    adjusted = join_skewed(candidates, by_score, ["chi2"], "tests", "term").drop(
        "tests"
    )
    return adjusted.filter(col("q_value") <= rate)
