"""DuckDB reference queries for the naive Bayes jobs."""

from termsieve.plans.common_sql import (
    DISTINCT_REVIEWS,
    FOLD,
    documents,
    top_k_sql,
    selection_ctes,
    build_query,
    tokens,
)


def _predictions(train_set: str, test_set: str, lengths: str = "[75]") -> str:
    """Build the ``predictions`` CTEs, scoring ``test_set`` rows with their fold's model per k."""
    return f"""{selection_ctes(documents(train_set, corpus="fold"))},
    lengths AS (SELECT unnest({lengths}) k),
    features AS MATERIALIZED (
        SELECT DISTINCT corpus, k, term FROM lengths, ({top_k_sql("scores", "corpus, category", 200)})
        WHERE term_rank <= k),
    likelihoods AS MATERIALIZED (
        SELECT corpus, k, category candidate, term, ln((coalesce(a, 0) + 1)
            / sum(coalesce(a, 0) + 1) OVER (PARTITION BY corpus, k, category)) summand
        FROM features JOIN sizes USING (corpus) LEFT JOIN pairs USING (corpus, category, term)),
    cases AS MATERIALIZED (SELECT *, fold corpus FROM {test_set}, lengths),
    summands AS (
        SELECT review_id, k, sizes.category candidate, ln(n_c / n) summand
        FROM cases JOIN sizes USING (corpus)
        UNION ALL
        SELECT review_id, k, candidate, summand
        FROM (SELECT *, unnest(list_distinct({tokens("review_text")})) term FROM cases)
        JOIN likelihoods USING (corpus, k, term)),
    candidates AS (
        SELECT review_id, k, candidate, sum(summand) score, count(*) - 1 known_terms,
               max(score) OVER (PARTITION BY review_id, k) best
        FROM summands GROUP BY review_id, k, candidate),
    predictions AS (
        FROM cases LEFT JOIN (
            SELECT review_id, k, known_terms, 1 / sum(exp(score - best)) probability,
                   min(candidate) FILTER (score >= best - 1e-9) predicted, max(score) log_score
            FROM candidates GROUP BY ALL) USING (review_id, k))"""


_SINGLE_FOLD = f"SELECT *, 0 fold FROM {DISTINCT_REVIEWS}"

NAIVE_BAYES_PREDICTIONS = build_query(
    _predictions(
        f"({_SINGLE_FOLD} WHERE {FOLD} <> 0)", f"({_SINGLE_FOLD} WHERE category <> '')"
    ),
    "SELECT review_id, review_id % 5 = 0 held_out, category, predicted, log_score FROM predictions",
)

FILL_MISSING_CATEGORIES = build_query(
    _predictions(
        f"({_SINGLE_FOLD})", f"({_SINGLE_FOLD} WHERE coalesce(category, '') = '')"
    ),
    """SELECT review_id, predicted, probability, coalesce(known_terms, 0) known_terms
    FROM predictions""",
)

_TRAIN_FOLDS = f"(FROM {DISTINCT_REVIEWS}, range(5) folds(fold) WHERE {FOLD} <> fold)"
_TEST_FOLD = f"(SELECT *, {FOLD} fold FROM {DISTINCT_REVIEWS} WHERE category <> '')"

CATEGORY_CONFUSION = build_query(
    _predictions(_TRAIN_FOLDS, _TEST_FOLD),
    """SELECT category, predicted, count(*) reviews,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
    FROM predictions GROUP BY category, predicted""",
)

CROSS_VALIDATE_SELECTION_SIZE = build_query(
    _predictions(_TRAIN_FOLDS, _TEST_FOLD, "[10, 25, 75, 200]"),
    """labelled AS (
        SELECT k, fold, category, count(*) tested, count(*) FILTER (predicted = category) correct
        FROM predictions GROUP BY ALL)""",
    """chosen AS (
        SELECT k, fold, predicted category, count(*) times FROM predictions GROUP BY 1, 2, 3)""",
    """SELECT k, fold::INT fold,
        (SELECT count(*) FROM features WHERE k = labelled.k AND corpus = labelled.fold)
            dictionary_size,
        sum(tested)::BIGINT tested, sum(correct)::BIGINT correct,
        avg(2 * correct / (tested + coalesce(times, 0))) macro_f1
    FROM labelled LEFT JOIN chosen USING (k, fold, category) GROUP BY labelled.k, labelled.fold""",
)

_WITH_PRODUCTS = (
    "(SELECT DISTINCT review_id, product_id, category, review_text FROM reviews)"
)

MISFILED_PRODUCTS = build_query(
    selection_ctes(documents(_WITH_PRODUCTS)),
    """filings AS (
        SELECT product_id, category, count(*) filed
        FROM docs WHERE product_id <> '' GROUP BY ALL)""",
    """products AS (
        SELECT product_id, sum(filed)::BIGINT n_docs,
               first(category ORDER BY filed DESC, category) filed_as
        FROM filings GROUP BY ALL)""",
    """uses AS MATERIALIZED (
        SELECT product_id, postings.category, term FROM postings JOIN docs USING (doc)
        WHERE term IN (SELECT term FROM dictionary))""",
    """rivals AS MATERIALIZED (
        SELECT product_id, category, (n_c - coalesce(filed, 0)) / (n - n_docs) prior,
               (SELECT count(*) FROM dictionary) + (
                   SELECT count(*) FROM uses WHERE uses.category = sizes.category
                      AND uses.product_id IS DISTINCT FROM products.product_id) total
        FROM products CROSS JOIN sizes LEFT JOIN filings USING (product_id, category)
        WHERE n_c > coalesce(filed, 0))""",
    """summands AS (
        SELECT product_id, category, ln(prior) summand FROM rivals
        UNION ALL
        SELECT product_id, category, ln((coalesce(a, 0) - coalesce(own, 0) + 1) / total)
        FROM rivals JOIN (SELECT product_id, term FROM uses) USING (product_id)
        LEFT JOIN pairs USING (category, term)
        LEFT JOIN (SELECT *, count(*) own FROM uses GROUP BY ALL)
            USING (product_id, category, term))""",
    """readings AS (
        SELECT product_id, category, sum(summand) score,
               score >= max(score) OVER (PARTITION BY product_id) - 1e-9 leads
        FROM summands GROUP BY product_id, category)""",
    """SELECT product_id, n_docs, filed_as,
        first(category ORDER BY category <> filed_as, category) FILTER (leads) reads_as,
        first(score ORDER BY category <> filed_as, category) FILTER (leads)
            - max(score) FILTER (category = filed_as) margin
    FROM products LEFT JOIN readings USING (product_id) GROUP BY product_id, n_docs, filed_as""",
)
