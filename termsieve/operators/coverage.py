"""Document coverage of the selected terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from termsieve.operators.documents import aggregate_per_review
from termsieve.sources.scratch import materialize, release, supersede


def coverage_by_length(
    documents: DataFrame, term_lists: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Count the documents that contain a selected term, for each list length ``k`` and category.

    ``term_lists`` holds the materialized lists of the maximum length. Shorter lists are prefixes
    of these, so a document's best rank determines which lengths cover it.
    """
    best_ranks = term_lists.groupBy("term").agg(expr("min(term_rank) AS best_rank"))
    ranks = term_lists.groupBy("term").agg(
        expr("min(term_rank) AS best_rank"),
        expr("map_from_entries(collect_list(struct(category, term_rank))) AS rank_in"),
    )
    exploded_lengths = explode(lit(sorted(set(lengths))))
    coverage = (
        aggregate_per_review(
            documents,
            materialize(ranks),
            expr("min(rank_in[category]) AS own_rank"),
            expr("min(best_rank) AS best_rank"),
        )
        .withColumn("k", exploded_lengths)
        .groupBy("k", "category")
        .agg(
            expr("sum(copies) AS n_c"),
            expr("sum(if(own_rank <= k, copies, 0L)) AS own_covered"),
            expr("sum(if(best_rank <= k, copies, 0L)) AS dictionary_covered"),
        )
    )
    dictionary_sizes = (
        best_ranks.withColumn("k", exploded_lengths)
        .groupBy("k")
        .agg(expr("count_if(best_rank <= k) AS dictionary_size"))
    )
    return coverage.join(dictionary_sizes, "k", "left").fillna(0, "dictionary_size")


def greedy_cover(
    documents: DataFrame, term_lists: DataFrame, max_picks: int
) -> DataFrame:
    """Greedily pick the terms that cover the most new documents from each materialized list.

    Documents with the same selected terms are collapsed into one weighted row. Each pick is one
    pass over those rows for all categories together, so a large category does not cause skew.
    Returns ``(category, pick_no, term, newly_covered, covered)``.
    """
    term_lists = term_lists.select("category", "term", "term_rank")
    term_sets = materialize(
        aggregate_per_review(
            documents, term_lists, expr("sort_array(collect_set(term_rank)) AS held")
        )
        .filter("size(held) > 0")
        .groupBy("category", "held")
        .agg(expr("sum(copies) AS documents"))
    )
    # Ordering by this struct puts the largest gain first and breaks ties by the better rank.
    argmax_expr = "min_by(struct(term_rank, gain), struct(-gain, term_rank))"
    state = term_sets.limit(0).selectExpr("category", "held AS picked", "held AS gains")
    for _ in range(max_picks):
        marginal_gains = (
            term_sets.join(state, "category", "left")
            .filter("picked IS NULL OR NOT arrays_overlap(held, picked)")
            .selectExpr("category", "documents", "explode(held) AS term_rank")
            .groupBy("category", "term_rank")
            .agg(expr("sum(documents) AS gain"))
        )
        next_state = (
            marginal_gains.unionByName(state, allowMissingColumns=True)
            .groupBy("category")
            .agg(
                expr("flatten(collect_list(picked)) AS picked"),
                expr("flatten(collect_list(gains)) AS gains"),
                expr(f"{argmax_expr} FILTER (WHERE gain > 0) AS best"),
            )
            .selectExpr(
                "category",
                "array_compact(array_append(picked, best.term_rank)) AS picked",
                "array_compact(array_append(gains, best.gain)) AS gains",
            )
        )
        state = supersede(state, next_state)
    release(term_sets)
    return (
        state.selectExpr(
            "category", "gains", "posexplode(picked) AS (position, term_rank)"
        )
        .join(term_lists, ["category", "term_rank"])
        .selectExpr(
            "category",
            "position + 1L AS pick_no",
            "term",
            "gains[position] AS newly_covered",
            "aggregate(slice(gains, 1, position + 1), 0L, (sum, gain) -> sum + gain) AS covered",
        )
    )
