"""DuckDB reference queries for the maintenance jobs."""

from termsieve.plans.common_sql import (
    COUNT_TABLE,
    DISTINCT_REVIEWS,
    EDITED,
    LINE_REVIEWS,
    LINES,
    RECORDS,
    documents,
    selection_ctes,
    build_query,
)

INGEST_REVIEW_LINES = build_query(LINES, "SELECT * FROM lines")

MERGE_COUNT_SHARDS = build_query(RECORDS, "SELECT * FROM merged")

VALIDATE_COUNT_SHARDS = build_query(
    RECORDS,
    """summed AS (
        SELECT shard_id, kind, term, category, sum(doc_count)::BIGINT total, count(*) n_records
        FROM records GROUP BY ALL)""",
    """findings AS (
        SELECT shard_id, sum(n_records) readable, count(*) FILTER (n_records > 1) repeated,
               max(total) FILTER (kind = 'n') n, sum(total) FILTER (kind = 'c') sized,
               count(*) FILTER (kind = 't' AND n_c IS NULL) orphans,
               count(*) FILTER (kind = 't' AND total > n_c) oversize
        FROM summed LEFT JOIN (SELECT shard_id, category, total n_c FROM summed WHERE kind = 'c')
            USING (shard_id, category)
        GROUP BY shard_id)""",
    """SELECT shard_id, n_lines, (n_lines - coalesce(readable, 0))::BIGINT unreadable_lines,
        coalesce(repeated, 0) repeated_keys, n, coalesce(sized, 0)::BIGINT category_total,
        coalesce(orphans, 0) orphan_pairs, coalesce(oversize, 0) oversize_pairs,
        coalesce(n = category_total, false)
            AND unreadable_lines = 0 AND orphan_pairs = 0 AND oversize_pairs = 0 is_sound
    FROM (SELECT shard_id, count(*) n_lines FROM count_lines GROUP BY ALL)
    LEFT JOIN findings USING (shard_id)""",
)

UPSERT_NEW_FILE_COUNTS = build_query(
    RECORDS,
    LINE_REVIEWS,
    COUNT_TABLE,
    """SELECT kind, term, category,
        coalesce(merged.doc_count, 0) + coalesce(counted.doc_count, 0) doc_count,
        coalesce(counted.doc_count, 0) added
    FROM merged FULL JOIN counted USING (kind, term, category)""",
)

APPLY_REVIEW_EDITS = build_query(EDITED, "SELECT * FROM edited")

COUNT_CHANGES_FROM_EDITS = build_query(
    EDITED,
    f"""both_sides AS (
        SELECT *, 'old' side FROM {DISTINCT_REVIEWS}
        UNION ALL BY NAME SELECT *, 'new' side FROM edited)""",
    selection_ctes(documents("both_sides", corpus="side")),
    COUNT_TABLE,
    """SELECT kind, term, category,
        coalesce(max(doc_count) FILTER (corpus = 'old'), 0) old_count,
        coalesce(max(doc_count) FILTER (corpus = 'new'), 0) new_count, new_count - old_count delta
    FROM counted GROUP BY kind, term, category HAVING delta <> 0""",
)
