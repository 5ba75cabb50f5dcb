"""DuckDB reference queries for the review corpus jobs."""

from termsieve.plans.common_sql import REVIEWS, build_query

REVIEW_TERM_SETS = build_query(
    REVIEWS,
    """SELECT review_id, label category, count(DISTINCT doc) copies,
        coalesce(string_agg(DISTINCT term, ' ' ORDER BY term), '') terms,
        count(DISTINCT term) term_count
    FROM docs LEFT JOIN postings USING (doc) GROUP BY review_id, label""",
)

CHI_SQUARE_SCORES = build_query(
    REVIEWS, "SELECT term, category, a, b, c, d, chi2 FROM scores"
)

TOP_TERMS = build_query(
    REVIEWS, "SELECT category, term, term_rank, a, f_t, chi2 FROM lists"
)

MERGED_DICTIONARY = build_query(
    REVIEWS, "SELECT term, term_index, n_categories, max_chi2 FROM dictionary"
)

CORPUS_SUMMARY = build_query(
    REVIEWS,
    """SELECT category, n_c,
        n_c - (SELECT count(DISTINCT doc) FROM postings WHERE category = s.category) termless_docs,
        (SELECT count(*) FROM pairs WHERE category = s.category) vocabulary,
        (SELECT count(*) FROM margins WHERE category = s.category AND a = f_t) exclusive_terms,
        n, count(*) OVER () n_categories
    FROM sizes s""",
)

TERM_DOCUMENT_FREQUENCY = build_query(
    REVIEWS,
    """SELECT term, f_t, n_categories, row_number() OVER (ORDER BY f_t DESC, term) frequency_rank
    FROM vocabulary""",
)
