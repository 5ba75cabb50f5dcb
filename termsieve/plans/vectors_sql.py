"""DuckDB reference query for the TF-IDF vector entries."""

from termsieve.plans.common_sql import DISTINCT_REVIEWS, REVIEWS, build_query, tokens

TFIDF_FEATURE_VECTORS = build_query(
    REVIEWS,
    f"""occurrences AS (
        SELECT review_id, unnest({tokens("review_text")}) term
        FROM {DISTINCT_REVIEWS} WHERE category <> '')""",
    """entries AS (
        SELECT review_id, term, term_index, count(*) tf, tf * ln((n + 1) / (f_t + 1)) raw
        FROM occurrences JOIN dictionary USING (term)
        GROUP BY review_id, term, term_index, n, f_t)""",
    """SELECT review_id, term, term_index, tf,
        raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) weight
    FROM entries""",
)
