"""DuckDB reference queries for the file-based report jobs, over tables of input file lines."""

from termsieve.plans.common_sql import (
    ARCHIVE,
    COUNT_TABLE,
    LINE_REVIEWS,
    RECORDS,
    REPORT,
    build_query,
)

CHI_SQUARE_REPORT = build_query(LINE_REVIEWS, REPORT, "SELECT * FROM report")

COUNT_CORPUS = build_query(
    LINE_REVIEWS, COUNT_TABLE, "SELECT * EXCLUDE (corpus) FROM counted"
)

CORPUS_TOTALS_FILE = build_query(
    RECORDS,
    """SELECT 1::BIGINT line_no, concat_ws(chr(9), 'n', coalesce(sum(doc_count), 0)) line
    FROM merged WHERE kind = 'n'
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY category), concat_ws(chr(9), 'c', category, doc_count)
    FROM merged WHERE kind = 'c'""",
)

REPORT_FROM_COUNTS = build_query(ARCHIVE, REPORT, "SELECT * FROM report")

STAGED_REPORT_RUN = build_query(
    LINE_REVIEWS,
    REPORT,
    """SELECT *, (SELECT count(*) FROM docs) n, (SELECT count(*) FROM sizes) n_categories
    FROM report""",
)
