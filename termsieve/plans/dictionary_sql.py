"""DuckDB reference queries for the dictionary evaluation jobs."""

from termsieve.plans.common_sql import REVIEWS, top_k_sql, build_query

DICTIONARY_SIZE_SWEEP = build_query(
    REVIEWS,
    "lengths AS (SELECT unnest([5, 10, 25, 75, 200]) k)",
    f"""chosen AS (
        SELECT k, category, term FROM lengths, ({top_k_sql("scores", "category", 200)})
        WHERE term_rank <= k)""",
    """reach AS (
        SELECT k, postings.category, count(DISTINCT doc) by_any,
               count(DISTINCT doc) FILTER (postings.category = chosen.category) by_own
        FROM postings JOIN chosen USING (term) GROUP BY ALL)""",
    """SELECT k, category, n_c, coalesce(by_own, 0) own_covered,
        coalesce(by_any, 0) dictionary_covered,
        (SELECT count(DISTINCT term) FROM chosen WHERE k = grid.k) dictionary_size
    FROM (FROM lengths, sizes) grid LEFT JOIN reach USING (k, category)""",
)

MIN_FREQUENCY_SWEEP = build_query(
    REVIEWS,
    "cutoffs AS (SELECT unnest([1, 2, 3, 5, 10, 25, 100]) min_docs)",
    """SELECT min_docs, category, count(*) all_pairs, count(*) FILTER (f_t >= min_docs) kept_pairs,
        count(term_rank) FILTER (f_t < min_docs) lost_selected,
        min(term_rank) FILTER (f_t < min_docs) best_lost_rank
    FROM cutoffs, (FROM margins LEFT JOIN lists USING (category, term, f_t)) GROUP BY ALL""",
)

TERM_EXAMPLE_REVIEWS = build_query(
    REVIEWS,
    """holders AS (
        SELECT DISTINCT label category, term, review_id, helpful_votes
        FROM postings JOIN lists USING (category, term) JOIN docs USING (doc))""",
    """SELECT category, term, row_number() OVER (
            PARTITION BY category, term ORDER BY helpful_votes DESC NULLS LAST, review_id
        ) example_rank, review_id, helpful_votes
    FROM holders QUALIFY example_rank <= 3""",
)

_COOCCURRENCE = """held AS (SELECT doc, term, f_t FROM postings JOIN dictionary USING (term)),
joint AS MATERIALIZED (
    SELECT x.term term_a, y.term term_b, count(*) together, x.f_t + y.f_t - together either
    FROM held x JOIN held y ON x.doc = y.doc AND x.term < y.term
    GROUP BY x.term, y.term, x.f_t, y.f_t)"""

SELECTED_TERM_COOCCURRENCE = build_query(
    REVIEWS,
    _COOCCURRENCE,
    "SELECT term_a, term_b, together, together / either jaccard FROM joint",
)

TERM_CLUSTERS = build_query(
    REVIEWS,
    _COOCCURRENCE,
    """links AS MATERIALIZED (
        SELECT unnest([term_a, term_b]) here, unnest([term_b, term_a]) there
        FROM joint WHERE 5 * together >= either)""",
    """reachable(term, here) AS (
        SELECT term, term FROM dictionary
        UNION SELECT term, there FROM reachable JOIN links USING (here))""",
    "SELECT term, min(here) cluster_term, count(*) cluster_size FROM reachable GROUP BY term",
)
