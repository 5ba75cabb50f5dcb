"""Term co-occurrence counts and redundancy-aware term selection."""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_xor, expr

from termsieve.functions.text import distinct_terms
from termsieve.operators.counting import Counts, attach_corpus_size, count_by_category
from termsieve.operators.documents import (
    explode_terms,
    aggregate_per_review,
    remove_stopwords,
)
from termsieve.operators.gram import gram_matrix
from termsieve.operators.ranking import number_rows, top_k
from termsieve.operators.scoring import score_pairs
from termsieve.operators.selection import ranking_order
from termsieve.sources.scratch import materialize, release, supersede

MAX_CANDIDATES_PER_PASS = 1000

_CATEGORY_WINDOW = "OVER (PARTITION BY category ORDER BY place)"


def cooccurrence(
    documents: DataFrame, terms: DataFrame, block: int | None = None
) -> DataFrame:
    """Count document co-occurrences of the materialized ``terms`` ``(term, term_index, f_t)``.

    Returns ``(i, j, term_a, term_b, together, either)`` for each co-occurring pair ``i < j``. If
    ``block`` is set, indices are compared only within blocks of that width.
    """
    term_indices = expr("sort_array(collect_set(term_index)) AS columns")
    cells = gram_matrix(
        aggregate_per_review(
            documents, terms.select("term", "term_index"), term_indices
        ),
        block,
    )
    return (
        cells.where("i < j")
        .join(terms.selectExpr("term_index AS i", "term AS term_a", "f_t AS f_a"), "i")
        .join(terms.selectExpr("term_index AS j", "term AS term_b", "f_t AS f_b"), "j")
        .selectExpr(
            "i", "j", "term_a", "term_b", "together", "f_a + f_b - together AS either"
        )
    )


def _distinct_candidates(
    documents: DataFrame, stopwords: DataFrame | None
) -> DataFrame:
    """Return scored pairs with ``place``, a global row number ordered by category and rank.

    Terms that occur in exactly the same rows are deduplicated to the first one, since the others
    would be rejected whether or not it is selected. This prunes the many terms unique to one long
    document. Row sets are compared by size and a 128-bit fingerprint.
    """
    hash_cols = ["print_0", "print_1"]
    hash_exprs = [
        f"bit_xor(xxhash64('{col}', review_id, row_key)) AS {col}" for col in hash_cols
    ]
    pairs = (
        explode_terms(documents)
        .groupBy("category", "term")
        .agg(expr("count(*) AS a"), *map(expr, hash_exprs))
    )
    pairs = remove_stopwords(pairs, stopwords).withColumns(
        {col: bit_xor(col).over(Window.partitionBy("term")) for col in hash_cols}
    )
    scores = score_pairs(
        Counts(pairs, attach_corpus_size(count_by_category(documents)))
    )
    scores = materialize(scores.select("category", "term", "f_t", "chi2", *hash_cols))
    return (
        number_rows(scores, ["category", *ranking_order()], "place")
        .groupBy("category", "f_t", "chi2", *hash_cols)
        .agg(expr("min(place) AS place"), expr("min(term) AS term"))
        .drop(*hash_cols)
    )


def _select_greedily(candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Greedily select up to ``k`` non-redundant terms from one category's bounded batch."""
    candidates = candidates.sort_values("place")
    selected = set()
    for term_index, overlapping in zip(
        candidates["term_index"], candidates["close_to"]
    ):
        if len(selected) < k and (
            overlapping is None or selected.isdisjoint(overlapping)
        ):
            selected.add(term_index)
    return candidates[candidates["term_index"].isin(selected)]


def _filter_redundant_terms(
    documents: DataFrame, batch: DataFrame, k: int, max_overlap: float
) -> DataFrame:
    """Return the terms selected from each category's batch, with that batch's ``last_place``."""
    block = k + MAX_CANDIDATES_PER_PASS
    batch = materialize(
        batch.selectExpr(
            "*",
            f"{block} * min(place) {_CATEGORY_WINDOW} + row_number() {_CATEGORY_WINDOW} - 1 AS term_index",
            "max(place) OVER (PARTITION BY category) AS last_place",
        )
    )
    overlaps = (
        cooccurrence(documents, batch, block)
        .where(expr("together / either") >= max_overlap)
        .groupBy(expr("j AS term_index"))
        .agg(expr("collect_list(i) AS close_to"))
    )
    with_overlaps = batch.join(overlaps, "term_index", "left")
    selected = with_overlaps.groupBy("category").applyInPandas(
        lambda candidates: _select_greedily(candidates, k), with_overlaps.schema
    )
    return supersede(batch, selected.drop("term_index", "close_to"))


def select_without_redundancy(
    documents: DataFrame, stopwords: DataFrame | None, k: int, max_overlap: float
) -> DataFrame:
    """Select the top ``k`` terms per category, skipping redundant terms.

    A term is redundant if the Jaccard index of its documents and those of an already selected term
    is at least ``max_overlap``. The text is tokenized once. Candidates are processed in batches,
    with one pass over the materialized terms per batch, until every category has ``k`` terms or no
    candidates left. ``documents`` must have a unique ``row_key``.
    Returns ``(category, term, pick_no, term_rank, chi2)``.
    """
    if not 0 < max_overlap <= 1:
        raise ValueError(
            f"max_overlap must be above 0 and at most 1, not {max_overlap}"
        )
    documents = materialize(
        documents.withColumn("terms", distinct_terms()).drop("text")
    )
    pending = materialize(_distinct_candidates(documents, stopwords))
    previous_terms = pending.limit(0)
    pass_results = []
    batch_size = min(2 * k, MAX_CANDIDATES_PER_PASS)
    while not pass_results or not pending.isEmpty():
        batch = top_k(pending, ["category"], ["place"], batch_size, "turn").drop("turn")
        selected = _filter_redundant_terms(
            documents, previous_terms.unionByName(batch), k, max_overlap
        )
        pass_results.append(selected.drop("last_place"))
        incomplete = (
            selected.groupBy("category", "last_place").count().where(f"count < {k}")
        )
        incomplete = materialize(incomplete.drop("count"))
        previous_terms = pass_results[-1].join(incomplete, "category", "left_semi")
        remaining = (
            pending.join(incomplete, "category")
            .where("place > last_place")
            .drop("last_place")
        )
        pending = supersede(pending, remaining)
        batch_size = min(4 * batch_size, MAX_CANDIDATES_PER_PASS)
    release(documents, pending)

    return (
        reduce(DataFrame.unionByName, pass_results)
        .distinct()
        .selectExpr(
            "category",
            "term",
            f"bigint(row_number() {_CATEGORY_WINDOW}) AS pick_no",
            f"place - min(place) {_CATEGORY_WINDOW} + 1 AS term_rank",
            "chi2",
        )
    )
