"""DuckDB reference query for the run manifest, over a table of input file lines."""

from termsieve.plans.common_sql import LINE_REVIEWS, build_query, tokens

FILE_MANIFEST = build_query(
    LINE_REVIEWS,
    f"""pieces AS (
        SELECT line_id, unnest(list_distinct({tokens("review_text", 2)})) term FROM docs)""",
    """by_line AS (
        SELECT line_id, count(*) pieces, count(*) FILTER (term IN (FROM stopwords)) stopped,
               bool_or(term IN (SELECT term FROM dictionary)) covered
        FROM pieces GROUP BY line_id)""",
    """SELECT source_file, count(*) n_lines, count(category) n_docs,
        count(*) FILTER (covered) covered_docs,
        coalesce(sum(pieces - stopped), 0)::BIGINT kept_terms,
        coalesce(sum(stopped), 0)::BIGINT stopped_terms
    FROM lines LEFT JOIN by_line USING (line_id) GROUP BY source_file""",
)
