"""Drift and stability of the selected terms across corpora, time periods and folds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, trunc

from termsieve.operators.counting import (
    count_terms,
    counts_from_table,
    leave_each_fold_out,
)
from termsieve.operators.documents import FOLDS, with_fold
from termsieve.operators.scoring import score_against_baseline
from termsieve.operators.selection import DEFAULT_TOP_K, rank_terms, select
from termsieve.plans.corpus import review_counts
from termsieve.sources.count_files import parse_counts
from termsieve.sources.scratch import materialize, scratch_path
from termsieve.sources.tables import load_documents, load_stopwords, read_table
from termsieve.stores.quarters import QuarterlyLists


def compare_selections(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare the top terms and their ranks between the archived counts and the current reviews."""
    archived = materialize(parse_counts(read_table(spark, data_dir, "count_lines")))
    old_terms = select(counts_from_table(archived), k)
    new_terms = select(review_counts(spark, data_dir), k)
    status_expr = """CASE WHEN old_rank IS NULL THEN 'entered'
                     WHEN new_rank IS NULL THEN 'dropped'
                     ELSE 'kept' END AS status"""
    join_keys = ["category", "term"]
    return (
        old_terms.selectExpr(*join_keys, "term_rank AS old_rank")
        .join(
            new_terms.selectExpr(*join_keys, "term_rank AS new_rank"), join_keys, "full"
        )
        .selectExpr("*", status_expr)
    )


def _period_start(period: str) -> Column:
    return trunc(col("reviewed_at").cast("date"), period)


def _dated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir, "reviewed_at").filter(
        "reviewed_at IS NOT NULL"
    )


def quarterly_top_terms(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    output: str | None = None,
    quarters: Sequence[date] = (),
) -> DataFrame:
    """Write the top terms per calendar quarter and return them with their previous-quarter rank.

    If ``quarters`` lists quarter start dates, only the reviews from those quarters are read and
    only their stored results are overwritten.
    """
    documents = _dated_documents(spark, data_dir)
    if quarters:
        if any(start.day != 1 or start.month % 3 != 1 for start in quarters):
            raise ValueError("quarters must be given by their first days")
        starts = [f"TIMESTAMP_NTZ '{start}'" for start in quarters]
        filters = [
            f"reviewed_at >= {ts} AND reviewed_at < {ts} + INTERVAL 3 MONTHS"
            for ts in starts
        ]
        documents = documents.filter(" OR ".join(filters))
    documents = documents.withColumn("quarter_start", _period_start("quarter"))
    counts = count_terms(
        documents, load_stopwords(spark, data_dir), within=["quarter_start"]
    )

    quarterly_store = QuarterlyLists(spark, output or scratch_path(spark, "quarters"))
    quarterly_store.replace(select(counts, k), quarters)
    selected_terms = quarterly_store.lists()
    previous_ranks = selected_terms.selectExpr(
        "add_months(quarter_start, 3) AS quarter_start",
        "category",
        "term",
        "term_rank AS previous_rank",
    )
    return selected_terms.join(
        previous_ranks, ["quarter_start", "category", "term"], "left"
    )


def trending_terms(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, months_before: int = 3
) -> DataFrame:
    """Return each month's top trending terms relative to the preceding ``months_before`` months."""
    documents = _dated_documents(spark, data_dir).withColumn(
        "category", _period_start("month")
    )
    counts = count_terms(documents, load_stopwords(spark, data_dir))

    month_index = expr("12 * year(category) + month(category)")
    lookback_window = (
        Window.partitionBy("term").orderBy(month_index).rangeBetween(-months_before, -1)
    )
    pairs = counts.pairs.withColumn(
        "b", coalesce(F.sum("a").over(lookback_window), lit(0))
    )
    baseline_sizes = (
        counts.sizes.selectExpr("*", f"explode(sequence(1, {months_before})) AS ahead")
        .groupBy(expr("add_months(category, ahead) AS category"))
        .agg(expr("sum(n_c) AS n_rival"))
    )
    scores = score_against_baseline(
        pairs.join(counts.sizes.join(baseline_sizes, "category"), "category")
    )
    return rank_terms(scores, k).selectExpr(
        "category AS month_start", "term", "term_rank", "a", "b", "chi2"
    )


def selection_stability(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Report each term's selection count and rank range as each of the five folds is held out.

    Terms are counted only once. Holding out a nonexistent fold yields the full-corpus selection.
    """
    documents = with_fold(load_documents(spark, data_dir))
    fold_counts = count_terms(
        documents, load_stopwords(spark, data_dir), within=["fold"]
    )
    selected_terms = select(leave_each_fold_out(fold_counts, range(FOLDS + 1)), k)
    return (
        selected_terms.withColumn(
            "partial_rank", expr(f"if(fold < {FOLDS}, term_rank, NULL)")
        )
        .groupBy("category", "term")
        .agg(
            expr("count(partial_rank) AS times_selected"),
            expr("min(partial_rank) AS best_rank"),
            expr("max(partial_rank) AS worst_rank"),
            expr(f"any(fold = {FOLDS}) AS in_full_selection"),
        )
        .filter("times_selected > 0")
    )
