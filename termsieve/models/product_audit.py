"""Classify each product from its combined reviews, using leave-one-out naive Bayes.

The model consists of counts, so holding out a product only requires subtracting its counts.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from termsieve.functions.text import distinct_terms
from termsieve.models.naive_bayes import TIE_WIDTH
from termsieve.operators.documents import (
    DOCUMENT_MARKER,
    explode_terms,
    join_term_lookup,
    with_document_marker,
)
from termsieve.sources.scratch import materialize

MAX_BROADCAST_COUNTS = 500_000
ROWS_PER_TASK = 500_000

_IS_MARK = f"term = '{DOCUMENT_MARKER}'"
_OF_PRODUCT = "OVER (PARTITION BY product_id)"


def _join_model_counts(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Join each product's term counts to the materialized model's, partitioned by product.

    The partition count keeps each task's aggregation by product and category small. A model
    within the size limit is broadcast, and a larger one is joined.
    """
    num_groups_expr = f"count_if({_IS_MARK}) * count(DISTINCT category)"
    num_rows = counts.selectExpr(f"count(*) + {num_groups_expr}").first()[0]
    num_partitions = max(
        math.ceil(num_rows / ROWS_PER_TASK),
        counts.sparkSession.sparkContext.defaultParallelism,
    )
    product_counts = counts.filter("product_id != ''").repartition(
        num_partitions, "product_id"
    )
    product_counts = product_counts.groupBy("product_id", "term").agg(
        expr("sum(count) AS uses"),
        expr("map_from_entries(collect_list((category, count))) AS uses_by_category"),
    )
    if model.count() <= MAX_BROADCAST_COUNTS:
        return product_counts.join(broadcast(model), "term", "left")
    joined = join_term_lookup(product_counts, model, owner="product_id", has_marks=True)
    return joined.repartition(num_partitions, "product_id")


def _leave_one_out_counts(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the counts with and without the product, for each product and category."""
    postings = explode_terms(reviews, with_document_marker(distinct_terms()))
    flagged = join_term_lookup(
        postings, dictionary.selectExpr("term", "true AS is_listed")
    )
    counts = flagged.filter(f"is_listed OR {_IS_MARK}").groupBy(
        "product_id", "category", "term"
    )
    counts = materialize(counts.count())
    by_term = counts.filter(f"NOT {_IS_MARK}").groupBy("category", "term")
    by_category = counts.groupBy("category", lit(DOCUMENT_MARKER).alias("term")).agg(
        expr(f"sum(if({_IS_MARK}, count, 0)) AS a"),
        expr(f"sum(if({_IS_MARK}, 0, count)) AS total"),
    )
    model = materialize(by_category.union(by_term.agg(F.sum("count"), lit(0))))
    return (
        _join_model_counts(counts, model)
        .withColumn("own", expr("nvl(try_element_at(uses_by_category, category), 0)"))
        .groupBy("product_id", "category")
        .agg(
            expr(f"sum(if({_IS_MARK}, own, 0)) AS filed"),
            expr(f"sum(if({_IS_MARK}, a - own, 0)) AS n_c"),
            expr(f"sum(if({_IS_MARK}, 0, own)) AS own_terms"),
            expr(f"sum(if({_IS_MARK}, 0, uses * ln(a - own + 1))) AS log_counts"),
            expr("sum(total) AS total"),
        )
    )


def audit_products(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(product_id, n_docs, filed_as, reads_as, margin)`` using a materialized dictionary."""
    score_expr = f"""CASE WHEN n_c > 0 THEN ln(n_c / n) + log_counts
        - n_terms * ln(greatest(total - own_terms + {dictionary.count()}, 1)) END AS score"""
    argmax_expr = f"""min((category != filed_as, category, score))
        FILTER (WHERE score >= best - {TIE_WIDTH}D) AS winner"""
    return (
        _leave_one_out_counts(reviews, dictionary)
        .selectExpr(
            "*",
            f"sum(n_c) {_OF_PRODUCT} AS n",
            f"sum(own_terms) {_OF_PRODUCT} AS n_terms",
            f"min_by(category, (-filed, category)) {_OF_PRODUCT} AS filed_as",
        )
        .selectExpr("product_id", "category", "filed", "filed_as", score_expr)
        .selectExpr("*", f"max(score) {_OF_PRODUCT} AS best")
        .groupBy("product_id", "filed_as")
        .agg(
            expr("sum(filed) AS n_docs"),
            expr("max(score) FILTER (WHERE category = filed_as) AS own_score"),
            expr(argmax_expr),
        )
        .selectExpr(
            "product_id",
            "n_docs",
            "filed_as",
            "winner.category AS reads_as",
            "winner.score - own_score AS margin",
        )
    )
