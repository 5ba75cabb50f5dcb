"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from termsieve.plans.common_sql import (
    COUNT_TABLE,
    DISTINCT_REVIEWS,
    EDITED,
    LINES,
    REVIEWS,
    documents,
    selection_ctes,
    build_query,
    tokens,
)

LINE_STATUS_COUNTS = build_query(
    LINES, "SELECT source_file, status, count(*) n_lines FROM lines GROUP BY ALL"
)

DISTINCT_COUNTS = build_query(
    selection_ctes(documents(DISTINCT_REVIEWS)),
    COUNT_TABLE,
    "SELECT * EXCLUDE (corpus) FROM counted",
)

WEEKLY_COUNTS = build_query(
    REVIEWS,
    """timely AS (
        SELECT doc, date_trunc('week', reviewed_at)::DATE week_start,
               count(*) OVER (PARTITION BY week_start, category) n_c
        FROM docs WHERE received_at <= reviewed_at + INTERVAL 168 HOUR)""",
    """SELECT week_start, category, term, count(*) a, n_c
    FROM postings JOIN timely USING (doc) SEMI JOIN lists USING (category, term) GROUP BY ALL""",
)

EDITED_TOP_TERMS = build_query(
    EDITED,
    selection_ctes(documents("edited")),
    "SELECT category, term, term_rank, a, chi2 FROM lists",
)

REVIEW_TAGS = build_query(
    REVIEWS,
    f"""held AS (
        SELECT review_id, unnest(list_distinct({tokens("review_text")})) term
        FROM {DISTINCT_REVIEWS})""",
    """best AS (
        SELECT review_id, category tag, count(*) keywords FROM held JOIN lists USING (term)
        WHERE a * n > f_t * n_c GROUP BY review_id, category
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY keywords DESC, category) = 1)""",
    f"""SELECT review_id, tag, coalesce(keywords, 0) hits
    FROM {DISTINCT_REVIEWS} LEFT JOIN best USING (review_id)""",
)
