"""DuckDB reference queries for the drift and stability jobs."""

from termsieve.plans.common_sql import (
    ARCHIVE,
    FOLD,
    REVIEWS,
    chi2,
    documents,
    top_k_sql,
    selection_ctes,
    build_query,
)

COMPARE_SELECTIONS = f"""SELECT category, term, old_rank, new_rank,
    CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'dropped'
         ELSE 'kept' END status
FROM ({build_query(ARCHIVE, "SELECT category, term, term_rank old_rank FROM lists")})
FULL JOIN ({build_query(REVIEWS, "SELECT category, term, term_rank new_rank FROM lists")})
    USING (category, term)"""

_DATED = "dated AS (FROM reviews WHERE reviewed_at IS NOT NULL)"

QUARTERLY_TOP_TERMS = build_query(
    _DATED,
    selection_ctes(
        documents("dated", corpus="date_trunc('quarter', reviewed_at)::DATE")
    ),
    """SELECT x.corpus quarter_start, x.category, x.term, x.term_rank, x.chi2,
        y.term_rank previous_rank
    FROM lists x LEFT JOIN lists y
        ON x.category = y.category AND x.term = y.term
        AND x.corpus = y.corpus + INTERVAL 3 MONTH""",
)

TRENDING_TERMS = build_query(
    _DATED,
    selection_ctes(
        documents(
            "(FROM dated WHERE category <> '')",
            label="date_trunc('month', reviewed_at)",
        )
    ),
    """earlier AS (
        SELECT x.category, x.n_c, sum(y.n_c) n_before
        FROM sizes x JOIN sizes y ON date_diff('month', y.category, x.category) BETWEEN 1 AND 3
        GROUP BY ALL)""",
    """cells AS (
        SELECT x.category, x.term, x.a, coalesce(
            sum(y.a) FILTER (date_diff('month', y.category, x.category) BETWEEN 1 AND 3), 0) b
        FROM pairs x JOIN pairs y USING (term) GROUP BY ALL)""",
    f"""surges AS (
        SELECT *, {chi2(f_t="a + b", n="n_c + n_before")} chi2
        FROM cells JOIN earlier USING (category) WHERE a * (n_before - b) > b * (n_c - a))""",
    f"""SELECT category::DATE month_start, term, term_rank, a, b::BIGINT b, chi2
    FROM ({top_k_sql("surges", "category")})""",
)

SELECTION_STABILITY = build_query(
    f"folds AS (FROM reviews, range(6) folds(left_out) WHERE {FOLD} <> left_out)",
    selection_ctes(documents("folds", corpus="left_out")),
    """SELECT category, term, count(*) FILTER (corpus < 5) times_selected,
        min(term_rank) FILTER (corpus < 5) best_rank, max(term_rank) FILTER (corpus < 5) worst_rank,
        max(corpus) = 5 in_full_selection
    FROM lists GROUP BY category, term HAVING times_selected > 0""",
)
