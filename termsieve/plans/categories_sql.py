"""DuckDB reference query for the category similarity job."""

from termsieve.plans.common_sql import REVIEWS, build_query

CATEGORY_SIMILARITY = build_query(
    REVIEWS,
    """profiles AS (
        SELECT category, term, pairs.a, term_rank
        FROM pairs LEFT JOIN lists USING (category, term))""",
    """lengths AS (
        SELECT category, sqrt(sum(a * a)) norm
        FROM sizes LEFT JOIN pairs USING (category) GROUP BY category)""",
    """shared AS (
        SELECT x.category category_a, y.category category_b, count(*) terms,
               count(x.term_rank + y.term_rank) listed, sum(x.a * y.a) dot
        FROM profiles x JOIN profiles y USING (term) GROUP BY ALL)""",
    """SELECT x.category category_a, y.category category_b, coalesce(terms, 0) shared_terms,
        coalesce(listed, 0) shared_selected, coalesce(dot, 0) / (x.norm * y.norm) cosine
    FROM lengths x JOIN lengths y ON x.category < y.category
    LEFT JOIN shared ON shared.category_a = x.category AND shared.category_b = y.category""",
)
