"""DuckDB reference queries for the alternative selection criteria."""

from termsieve.plans.common_sql import ALL_PAIRS, REVIEWS, chi2, top_k_sql, build_query

CATEGORY_PAIR_CONTRAST = build_query(
    REVIEWS,
    ALL_PAIRS,
    f"""matches AS (
        SELECT x.category, y.category rival, term, x.a, y.a b,
               {chi2("x.a", "x.a + y.a", "x.n_c", "x.n_c + y.n_c")} chi2
        FROM margins x JOIN every_pair y USING (term)
        WHERE x.a * (y.n_c - y.a) > y.a * (x.n_c - x.a))""",
    f"""SELECT category, rival, term, term_rank, a, b, chi2
    FROM ({top_k_sql("matches", "category, rival")})""",
)

UNDERUSED_TERMS = build_query(
    REVIEWS,
    ALL_PAIRS,
    f"avoided AS (SELECT *, {chi2()} chi2 FROM every_pair WHERE a * n < f_t * n_c)",
    f"""SELECT category, term, term_rank, a, f_t * n_c / n expected, chi2
    FROM ({top_k_sql("avoided", "category")})""",
)


def _log_choose(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


RARE_TERM_EXACT_TEST = build_query(
    REVIEWS,
    """outcomes AS (
        SELECT *, unnest(range(a, least(f_t, n_c) + 1)) x FROM scores WHERE f_t * n_c < 5 * n)""",
    f"""tails AS (
        SELECT term, category, a, f_t, sum(exp({_log_choose("f_t", "x")}
            + {_log_choose("n - f_t", "n_c - x")} - {_log_choose("n", "n_c")})) tail
        FROM outcomes GROUP BY ALL)""",
    """SELECT term, category, a, f_t, least(1, greatest(1e-300, tail)) p_value,
        term_rank IS NOT NULL is_selected
    FROM tails LEFT JOIN lists USING (term, category, a, f_t)""",
)

GLOBAL_CHI_SQUARE_SELECTION = build_query(
    REVIEWS,
    ALL_PAIRS,
    """pearson AS (
        SELECT term, sum((a - expected) ** 2 * (1 / expected + 1 / (n_c - expected))) chi2
        FROM (SELECT *, f_t * n_c / n expected FROM every_pair WHERE f_t < n) GROUP BY term)""",
    """SELECT term, row_number() OVER (ORDER BY round(chi2, 6) DESC, term) term_rank, chi2,
        term IN (SELECT term FROM dictionary) in_dictionary
    FROM pearson QUALIFY term_rank <= (SELECT count(*) FROM dictionary)""",
)

_BITS = " + ".join(
    f"CASE WHEN {cell} > 0 THEN {cell} / n * log2({cell} * n / (({row}) * ({column}))) ELSE 0 END"
    for cell, row, column in [
        ("a", "a + b", "a + c"),
        ("b", "a + b", "b + d"),
        ("c", "c + d", "a + c"),
        ("d", "c + d", "b + d"),
    ]
)

INFORMATION_GAIN_TERMS = build_query(
    REVIEWS,
    f"gains AS (SELECT category, term, n, greatest(0, {_BITS}) gain FROM scores)",
    f"""SELECT category, term, best.term_rank, gain, lists.term_rank chi2_rank
    FROM ({top_k_sql("gains", "category", order="round(n * gain, 6) DESC")}) best
    LEFT JOIN lists USING (category, term)""",
)

ODDS_RATIO_TERMS = build_query(
    REVIEWS,
    """signs AS (
        SELECT category, term, a,
               ln((2 * a + 1) * (2 * d + 1) / ((2 * b + 1) * (2 * c + 1))) log_odds,
               log_odds - 1.96 * sqrt(list_sum([2 / (2 * x + 1) FOR x IN [a, b, c, d]])) lower_bound
        FROM scores WHERE lower_bound > 0)""",
    f"""SELECT category, term, best.term_rank, a, log_odds, lower_bound, lists.term_rank chi2_rank
    FROM ({top_k_sql("signs", "category", order="lower_bound DESC")}) best
    LEFT JOIN lists USING (category, term, a)""",
)
