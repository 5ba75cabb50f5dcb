"""Simple DuckDB SQL reference implementations of two jobs, used by tests to check their output."""

from string import ascii_lowercase, ascii_uppercase

_TEXTS = rf"""texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) words FROM documents),
tokens AS (
    SELECT doc_id, unnest(words) word, generate_subscripts(words, 1) place, len(words) n_words
    FROM texts)"""

NEAR_DUPLICATE_CLASSES = f"""WITH RECURSIVE {_TEXTS},
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) shingle
    FROM tokens QUALIFY place >= least(n_words, 5)),
sizes AS (
    SELECT doc_id, count(shingle) n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id a, y.doc_id b, count(*) common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)),
reach AS (
    SELECT doc_id, doc_id reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n n_shingles, min(reached) component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL"""


def _count_in_other_documents(*columns: str) -> str:
    corpus_count = f"count(*) OVER (PARTITION BY {', '.join(columns) or 'true'})"
    return f"{corpus_count} - count(*) OVER (PARTITION BY {', '.join(['doc_id', *columns])})"


BACKOFF_SCORES = f"""WITH {_TEXTS},
ngrams AS (
    SELECT doc_id, place, word w3, lag(word, 1, '') OVER own w2, lag(word, 2, '') OVER own w1
    FROM tokens WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
counts AS (
    SELECT doc_id, place, {_count_in_other_documents()} c0, {_count_in_other_documents("w3")} c1,
        {_count_in_other_documents("w2", "w3")} c2, {_count_in_other_documents("w1", "w2", "w3")} c3,
        {_count_in_other_documents("place")} openings
    FROM ngrams),
scores AS (
    SELECT doc_id, sign(c1) + sign(c2) + sign(c3) longest, log10(CASE
        WHEN c3 > 0 THEN c3 / coalesce(lag(c2) OVER own, openings)
        WHEN c2 > 0 THEN 0.4 * c2 / coalesce(lag(c1) OVER own, openings)
        ELSE 0.16 * greatest(c1, 1) / greatest(c0, 1) END) score
    FROM counts WINDOW own AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) n_words, coalesce(sum(score), 0) log10_score,
    pow(10, -avg(score)) perplexity,
    count(*) FILTER (longest = 0) unknown_words, count(*) FILTER (longest = 1) unigram_matches,
    count(*) FILTER (longest = 2) bigram_matches, count(*) FILTER (longest = 3) trigram_matches
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id"""
