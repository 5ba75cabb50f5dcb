"""Shared common table expressions (CTEs) for building the DuckDB reference queries.

The queries prioritize simplicity over performance. Tests compare their results with the output of
the Spark jobs; the jobs themselves never run them.
"""

_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
_DELIMITER = rf"[{_SPACE}\p{{Nd}}()\[\]{{}}.!?,;:+=\-_\x22\x27\x60~#@&*%€$§\\/]+"


def build_query(*parts: str) -> str:
    """Build a ``WITH`` statement where the last part is the main query and the rest are CTEs."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def lower(text: str) -> str:
    """Return SQL to lowercase ``text``, adding the final sigma and dotted I rules DuckDB omits."""
    final_sigma = rf"regexp_replace({text}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def tokens(text: str, min_length: int = 1) -> str:
    """Return SQL that splits ``text`` into a list of tokens."""
    raw_tokens = f"regexp_split_to_array(coalesce({lower(text)}, ''), '{_DELIMITER}')"
    return f"list_filter({raw_tokens}, lambda token: length(token) >= {min_length})"


def chi2(a: str = "a", f_t: str = "f_t", n_c: str = "n_c", n: str = "n") -> str:
    """Return SQL for chi-square, reducing the fraction first so that equal scores tie exactly."""
    a, f_t, n_c, n = (f"({count})::HUGEINT" for count in (a, f_t, n_c, n))
    excess = f"({a} * {n} - {f_t} * {n_c})"
    num = f"({n} * {excess} * {excess})"
    denom = f"({f_t} * ({n} - {f_t}) * {n_c} * ({n} - {n_c}))"
    divisor = f"gcd({num}, {denom})"
    return f"({num} // {divisor})::DOUBLE / ({denom} // {divisor})::DOUBLE"


def top_k_sql(source: str, group: str, k: int = 75, order: str = "chi2 DESC") -> str:
    """Return a query for the top ``k`` terms per group, with ``term_rank``."""
    return f"""SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY {order}, term) term_rank
        FROM {source} QUALIFY term_rank <= {k}"""


def documents(source: str, corpus: str = "0", label: str = "category") -> str:
    """Build the ``docs`` CTE: labelled rows of ``source`` with a ``doc`` ID and ``corpus`` key."""
    return f"""docs AS MATERIALIZED (
        SELECT row_number() OVER () doc, {corpus} corpus, {label} AS label, *
        FROM {source} WHERE {label}::VARCHAR <> '')"""


STOPWORDS = f"""stopwords AS (
    SELECT {lower(f"regexp_replace(line, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')")} term
    FROM stopword_lines WHERE term <> '')"""

NO_STOPWORDS = "stopwords AS (SELECT '' term)"

POSTINGS = f"""postings AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT doc, corpus, label category, unnest({tokens("review_text", 2)}) term FROM docs)
    WHERE term NOT IN (FROM stopwords))"""

COUNTS = """pairs AS (SELECT corpus, category, term, count(*) a FROM postings GROUP BY ALL),
sizes AS (
    SELECT corpus, label category, count(*) n_c, sum(n_c) OVER (PARTITION BY corpus)::BIGINT n
    FROM docs GROUP BY corpus, label)"""

SCORES = f"""vocabulary AS (
    SELECT corpus, term, sum(a)::BIGINT f_t, count(*) n_categories FROM pairs GROUP BY ALL),
margins AS (
    SELECT corpus, category, term, a, f_t, n_c, n
    FROM pairs JOIN vocabulary USING (corpus, term) JOIN sizes USING (corpus, category)),
scores AS MATERIALIZED (
    SELECT *, f_t - a b, n_c - a c, n - n_c - f_t + a d, {chi2()} chi2 FROM margins
    WHERE f_t::HUGEINT * (n - f_t) * n_c * (n - n_c) > 0),
lists AS MATERIALIZED ({top_k_sql("scores", "corpus, category")}),
dictionary AS (
    SELECT corpus, term, row_number() OVER (PARTITION BY corpus ORDER BY term) - 1 term_index,
           count(*) n_categories, max(chi2) max_chi2, f_t, n
    FROM lists GROUP BY corpus, term, f_t, n)"""


def selection_ctes(docs: str, stopwords: str = STOPWORDS) -> str:
    """Chain the CTEs from ``docs`` to ``postings``, ``scores``, ``lists`` and ``dictionary``."""
    return ",\n".join([stopwords, docs, POSTINGS, COUNTS, SCORES])


REVIEWS = selection_ctes(documents("reviews"))

DISTINCT_REVIEWS = "(SELECT DISTINCT review_id, category, review_text FROM reviews)"

FOLD = "((review_id % 5) + 5) % 5"

ALL_PAIRS = """every_pair AS (
    SELECT category, term, coalesce(a, 0) a, f_t, n_c, n
    FROM vocabulary JOIN sizes USING (corpus) LEFT JOIN pairs USING (corpus, category, term))"""

COUNT_TABLE = """counted AS (
    SELECT corpus, 't' kind, term, category, a doc_count FROM pairs
    UNION ALL SELECT corpus, 'c', '', category, n_c FROM sizes
    UNION ALL SELECT DISTINCT corpus, 'n', '', '', n FROM sizes)"""

REPORT = """category_lines AS (
    SELECT category,
           category || ' ' || string_agg(printf('%s:%.4f', term, chi2), ' ' ORDER BY term_rank) line
    FROM lists GROUP BY category),
dictionary_line AS (SELECT coalesce(string_agg(term, ' ' ORDER BY term), '') line FROM dictionary),
report AS (
    SELECT row_number() OVER (ORDER BY category NULLS LAST) line_no, line
    FROM (FROM category_lines UNION ALL BY NAME FROM dictionary_line))"""


def _last_string(field_name: str) -> str:
    value = "CASE WHEN field.type = 'VARCHAR' THEN field.value ->> '$' ELSE '' END"
    return f"arg_max({value}, field.id) FILTER (field.key = '{field_name}')"


# DuckDB's JSON parser accepts trailing commas, so explicitly reject any outside string literals.
LINES = rf"""objects AS MATERIALIZED (
    SELECT line_id, line FROM review_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
      AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]')),
fields AS (
    SELECT line_id, {_last_string("category")} named, {_last_string("reviewText")} written
    FROM objects, json_each(line) field GROUP BY line_id),
lines AS (
    SELECT line_id, source_file,
           CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN line_id NOT IN (SELECT line_id FROM objects) THEN 'malformed'
                WHEN named <> '' THEN 'accepted' ELSE 'unlabelled' END status,
           nullif(named, '') category,
           CASE WHEN named <> '' THEN coalesce(written, '') END review_text
    FROM review_lines LEFT JOIN fields USING (line_id))"""

LINE_REVIEWS = f"{LINES},\n{selection_ctes(documents('lines'))}"

RECORDS = r"""halves AS (
    SELECT shard_id, TRY_CAST(regexp_extract(line, '^(.*)\t', 1) AS JSON) json_key,
           TRY_CAST(regexp_extract(line, '\t *(-?(0|[1-9][0-9]*)) *$', 1) AS BIGINT) doc_count
    FROM count_lines),
records AS MATERIALIZED (
    SELECT shard_id, json_key ->> 0 kind,
           CASE kind WHEN 't' THEN json_key ->> 1 ELSE '' END term,
           CASE kind WHEN 't' THEN json_key ->> 2 WHEN 'c' THEN json_key ->> 1
                     WHEN 'n' THEN '' END category,
           doc_count
    FROM halves
    WHERE list_distinct(json_type(json_key, '$[*]')) = ['VARCHAR']
      AND category IS NOT NULL AND doc_count IS NOT NULL),
merged AS (
    SELECT kind, term, category, sum(doc_count)::BIGINT doc_count, count(DISTINCT shard_id) n_shards
    FROM records GROUP BY ALL)"""

ARCHIVE = f"""{RECORDS},
pairs AS (SELECT 0 corpus, category, term, doc_count a FROM merged WHERE kind = 't'),
sizes AS (
    SELECT 0 corpus, category, doc_count n_c,
           coalesce((SELECT doc_count FROM merged WHERE kind = 'n'), 0) n
    FROM merged WHERE kind = 'c'),
{SCORES}"""

EDITED = f"""deciding AS (
    FROM review_edits WHERE edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC) = 1),
edited AS (
    SELECT *, 'kept' origin FROM {DISTINCT_REVIEWS} ANTI JOIN deciding USING (review_id)
    UNION ALL
    SELECT review_id, category, review_text,
           CASE WHEN review_id IN (SELECT review_id FROM reviews) THEN 'updated' ELSE 'inserted' END
    FROM deciding WHERE edit_kind = 'upsert')"""
