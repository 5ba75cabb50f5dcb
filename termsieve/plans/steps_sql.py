"""DuckDB reference queries for each step of term selection."""

from termsieve.plans.common_sql import (
    COUNT_TABLE,
    LINES,
    NO_STOPWORDS,
    RECORDS,
    REPORT,
    REVIEWS,
    documents,
    lower,
    selection_ctes,
    build_query,
    tokens,
)


def _joined_tokens_sql(tokens_expr: str) -> str:
    return f"""SELECT review_id, category, coalesce(array_to_string({tokens_expr}, ' '), '') tokens
    FROM reviews WHERE category <> ''"""


_POSTINGS = "SELECT review_id, label category, term FROM postings JOIN docs USING (doc)"

PARSED_REVIEWS = build_query(
    LINES, "SELECT category, review_text AS text FROM lines WHERE status = 'accepted'"
)
PARSED_COUNTS = build_query(
    RECORDS, "SELECT kind, term, category, doc_count FROM merged"
)

ALL_DOCUMENTS = (
    "SELECT review_id, category, coalesce(review_text, '') AS text FROM reviews"
)
LABELLED_DOCUMENTS = f"{ALL_DOCUMENTS} WHERE category <> ''"
LOWERCASED_DOCUMENTS = (
    f"SELECT * REPLACE ({lower('text')} AS text) FROM ({LABELLED_DOCUMENTS})"
)
ALL_TOKENS = _joined_tokens_sql(tokens("review_text"))
LONG_TOKENS = _joined_tokens_sql(tokens("review_text", 2))
DISTINCT_TOKENS = _joined_tokens_sql(
    f"list_sort(list_distinct({tokens('review_text', 2)}))"
)
ALL_POSTINGS = build_query(
    selection_ctes(documents("reviews"), NO_STOPWORDS), _POSTINGS
)
TERM_POSTINGS = build_query(REVIEWS, _POSTINGS)

CATEGORY_SIZES = (
    "SELECT category, count(*) n_c FROM reviews WHERE category <> '' GROUP BY category"
)
CORPUS_SIZE = "SELECT count(*) n FROM reviews WHERE category <> ''"
PAIR_COUNTS = build_query(REVIEWS, "SELECT category, term, a FROM pairs")
TERM_TOTALS = build_query(REVIEWS, "SELECT term, f_t, n_categories FROM vocabulary")
COUNTS_WITH_ARCHIVE = build_query(
    REVIEWS,
    COUNT_TABLE,
    RECORDS,
    """SELECT kind, term, category, sum(doc_count)::BIGINT doc_count
    FROM (FROM counted UNION ALL BY NAME FROM merged) GROUP BY ALL""",
)

PAIRS_WITH_TERM_TOTAL = build_query(
    REVIEWS, "SELECT category, term, a, f_t FROM margins"
)
PAIRS_WITH_CATEGORY_SIZE = build_query(
    REVIEWS, "SELECT category, term, a, n_c FROM margins"
)
PAIRS_WITH_MARGINS = build_query(
    REVIEWS, "SELECT category, term, a, f_t, n_c, n FROM margins"
)
SCORABLE_PAIRS = build_query(
    REVIEWS, "SELECT category, term, a, f_t, n_c, n FROM scores"
)
PAIR_CELLS = build_query(REVIEWS, "SELECT category, term, a, b, c, d FROM scores")
PAIR_SCORES = build_query(
    REVIEWS, "SELECT category, term, chi2, a * d > b * c is_overused FROM scores"
)

TERM_LISTS = build_query(
    REVIEWS,
    "SELECT category, string_agg(term, ' ' ORDER BY term_rank) terms FROM lists GROUP BY 1",
)
CATEGORY_ORDER = f"SELECT *, row_number() OVER (ORDER BY category) category_no FROM ({CATEGORY_SIZES})"
CATEGORY_LINES = build_query(REVIEWS, REPORT, "SELECT * FROM category_lines")
DICTIONARY_LINE = build_query(REVIEWS, REPORT, "SELECT * FROM dictionary_line")
REPORT_LINES = build_query(REVIEWS, REPORT, "SELECT * FROM report")
