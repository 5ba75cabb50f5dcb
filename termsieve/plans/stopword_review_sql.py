"""DuckDB reference queries for the stopword review jobs."""

from termsieve.plans.common_sql import (
    ALL_PAIRS,
    NO_STOPWORDS,
    REVIEWS,
    STOPWORDS,
    documents,
    selection_ctes,
    build_query,
)

STOPWORD_CANDIDATES = build_query(
    REVIEWS,
    ALL_PAIRS,
    """common AS (
        SELECT term, f_t, sum(abs(a * n - f_t * n_c)) / (2 * f_t * n) unevenness
        FROM every_pair WHERE 100 * f_t >= n GROUP BY term, f_t, n)""",
    """SELECT term, row_number() OVER (ORDER BY unevenness, term) candidate_rank, f_t, unevenness
    FROM common QUALIFY candidate_rank <= 75""",
)

_ENTRIES = build_query(
    STOPWORDS, "SELECT term, count(*) listed FROM stopwords GROUP BY term"
)

STOPWORD_AUDIT = build_query(
    f"entries AS ({_ENTRIES})",
    selection_ctes(documents("reviews"), NO_STOPWORDS),
    """SELECT term stopword, listed times_listed,
        (SELECT count(*) FROM postings WHERE term = entries.term) f_t,
        (SELECT max(chi2) FROM scores WHERE term = entries.term) max_chi2,
        (SELECT count(*) FROM lists WHERE term = entries.term) selected_in
    FROM entries""",
)
