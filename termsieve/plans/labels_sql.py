"""DuckDB reference queries for term selection with alternative labels, terms and documents."""

from termsieve.plans.common_sql import (
    COUNTS,
    NO_STOPWORDS,
    RECORDS,
    SCORES,
    STOPWORDS,
    documents,
    selection_ctes,
    build_query,
    tokens,
)

TOP_TERMS_BY_LANGUAGE = build_query(
    "texts AS (SELECT lang, text review_text FROM documents)",
    selection_ctes(documents("texts", label="lang"), NO_STOPWORDS),
    "SELECT category lang, term, term_rank, a, chi2 FROM lists",
)

TOP_TERMS_JOINED_LABELS = build_query(
    """texts AS (
        SELECT text review_text, unnest(['quality', 'toxic']) named, unnest([quality, toxic]) class
        FROM documents JOIN labels USING (doc_id))""",
    selection_ctes(documents("texts", corpus="named", label="class"), NO_STOPWORDS),
    "SELECT corpus label_name, category label_value, term, term_rank, chi2 FROM lists",
)

TOP_TERMS_BY_PRODUCT = build_query(
    selection_ctes(documents("reviews", label="product_id")),
    "SELECT category product_id, term, term_rank, a, chi2 FROM lists",
)

DEPARTMENT_TOP_TERMS = build_query(
    RECORDS,
    """rolled_up AS (
        SELECT kind, term, department, sum(doc_count)::BIGINT total
        FROM merged JOIN category_departments USING (category)
        WHERE department <> '' GROUP BY ALL)""",
    """pairs AS (
        SELECT 0 corpus, department category, term, total a FROM rolled_up WHERE kind = 't')""",
    """sizes AS (
        SELECT 0 corpus, department category, total n_c, sum(total) OVER () n
        FROM rolled_up WHERE kind = 'c')""",
    SCORES,
    "SELECT category department, term, term_rank, a, chi2 FROM lists",
)

RATING_TERMS_PER_CATEGORY = build_query(
    "rated AS (FROM reviews WHERE category <> '' AND rating BETWEEN 1 AND 5)",
    selection_ctes(documents("rated", corpus="category", label="rating")),
    "SELECT corpus category, lists.category rating, term, term_rank, a, chi2 FROM lists",
)

TOP_BIGRAMS = build_query(
    STOPWORDS,
    documents("reviews"),
    f"""words AS (
        FROM (SELECT doc, label, unnest(found) word, generate_subscripts(found, 1) place
              FROM (SELECT *, {tokens("review_text")} AS found FROM docs))
        WHERE length(word) > 1 AND word NOT IN (FROM stopwords))""",
    """postings AS (
        SELECT DISTINCT x.doc, 0 corpus, x.label category, x.word || ' ' || y.word term
        FROM words x JOIN words y ON x.doc = y.doc AND x.place + 1 = y.place)""",
    COUNTS,
    SCORES,
    "SELECT category, term bigram, term_rank bigram_rank, a, chi2 FROM lists",
)

TOP_TERMS_POOLED_BY_REVIEWER = build_query(
    """pools AS (
        SELECT category, string_agg(review_text, ' ') review_text FROM reviews
        GROUP BY category, reviewer_id,
                 CASE WHEN coalesce(reviewer_id, '') = '' THEN review_id END)""",
    selection_ctes(documents("pools")),
    "SELECT category, term, term_rank, a, chi2 FROM lists",
)
