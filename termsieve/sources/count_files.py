"""Readers and writers for the two intermediate text formats between counting and scoring.

A *count file* has one record per line: a JSON key, a tab and a document count. The keys are
``["t", term, category]``, ``["c", category]`` and ``["n"]``.

A *totals file* repeats the sizes: ``n<TAB>size``, then ``c<TAB>category<TAB>size`` per category.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    from_json,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from termsieve.operators.counting import COUNT_KEY, merge_counts
from termsieve.sources.files import new_folder, write_text_file
from termsieve.sources.review_files import JSON_OF_ANY_SIZE

_STRING = r'\s*+"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+'
_RECORD = rf"^\s*+\[{_STRING}(?:,{_STRING})*+\] *+\t *+(-?(?:0|[1-9][0-9]*+)) *+\z"
_CATEGORY_TOTAL = r"(?s)\nc\t(.*?)\t(-?[0-9]+)(?=\r?\n|\z)"
_AMBIGUOUS_TOTAL_SUFFIX = r"\t-?[0-9]+\r?\n"
_TERM_RECORD = r'^\s*+\[\s*+"t"'


def classify_records(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its parsed ``kind, term, category, doc_count``, all null if malformed.

    Extra trailing elements in the key array are ignored.
    """
    other_cols = [name for name in lines.columns if name != "line"]
    # The regex validates the whole line; the JSON parser decodes the key and ignores the rest.
    key = from_json("line", "array<string>", JSON_OF_ANY_SIZE)
    count = regexp_extract("line", _RECORD, 1).try_cast("bigint")
    record_expr = """CASE WHEN number IS NULL THEN NULL
        WHEN size(key) >= 3 AND key[0] = 't' THEN struct('t', key[1], key[2], number)
        WHEN size(key) >= 2 AND key[0] = 'c' THEN struct('c', '', key[1], number)
        WHEN size(key) >= 1 AND key[0] = 'n' THEN struct('n', '', '', number) END"""
    # A generator blocks predicate pushdown, so downstream filters never re-parse a line.
    parsed = lines.select(
        *other_cols, inline(array(struct(key, count))).alias("key", "number")
    )
    return parsed.select(
        *other_cols, inline(array(expr(record_expr))).alias(*COUNT_KEY, "doc_count")
    )


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse lines into a count table, dropping malformed lines and summing duplicate keys."""
    return merge_counts(
        classify_records(lines.select("line")).filter("kind IS NOT NULL")
    )


def scan_counts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all count files at or under ``path`` into a count table."""
    return parse_counts(spark.read.text(path, recursiveFileLookup=True).toDF("line"))


def scan_sizes(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the corpus and category sizes from count files, without parsing the term records."""
    lines = spark.read.text(path, recursiveFileLookup=True).toDF("line")
    return parse_counts(lines.filter(~col("line").rlike(_TERM_RECORD))).filter(
        "kind != 't'"
    )


def scan_shard_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read count files as ``(shard_id, line)`` rows, treating each directory as a shard."""
    return spark.read.text(list(paths), recursiveFileLookup=True).select(
        regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("shard_id"),
        col("value").alias("line"),
    )


def write_counts(counts: DataFrame, path: str) -> None:
    """Write a count table to a new directory of count files, in parallel."""
    key_expr = """CASE kind WHEN 't' THEN array(kind, term, category)
                       WHEN 'c' THEN array(kind, category)
                       ELSE array(kind) END"""
    with new_folder(counts.sparkSession, path) as staging_dir:
        counts.selectExpr(rf"concat(to_json({key_expr}), '\t', doc_count)").write.text(
            staging_dir
        )


def write_totals(counts: DataFrame, path: str) -> None:
    """Write the sizes in a count table to a totals file. A missing corpus size defaults to 0."""
    default_corpus_size = counts.sparkSession.sql(
        "SELECT 'n' AS kind, '' AS term, '' AS category, 0L AS doc_count"
    )
    lines = merge_counts(counts.filter("kind != 't'"), default_corpus_size).selectExpr(
        "kind = 'c' AS is_category",
        "category",
        r"concat_ws('\t', kind, if(kind = 'c', category, NULL), doc_count) AS line",
    )
    write_text_file(lines, ["is_category", "category"], path)


def scan_totals(
    spark: SparkSession, path: str, counts_path: str | None = None
) -> DataFrame:
    """Read a totals file as a count table. Category names may contain tabs and newlines.

    A name containing a tab followed by a number and a newline is ambiguous: it can parse as two
    records. If the count files at ``counts_path`` contain such a name, the categories and their
    sizes are read from those files instead.
    """
    text = spark.read.text(path, wholetext=True)
    corpus_size = text.select(
        lit("n").alias("kind"),
        lit("").alias("category"),
        regexp_extract("value", r"^n\t(-?[0-9]+)", 1).alias("size"),
    )
    names, sizes = (
        regexp_extract_all("value", lit(_CATEGORY_TOTAL), group) for group in (1, 2)
    )
    category_sizes = text.select(lit("c"), inline(arrays_zip(names, sizes)))
    if counts_path:
        source_sizes = scan_sizes(spark, counts_path).filter("kind = 'c'").drop("term")
        if not source_sizes.filter(
            col("category").rlike(_AMBIGUOUS_TOTAL_SUFFIX)
        ).isEmpty():
            category_sizes = source_sizes.withColumn(
                "doc_count", expr("string(doc_count)")
            )
    return corpus_size.union(category_sizes).selectExpr(
        "kind", "'' AS term", "category", "bigint(size) AS doc_count"
    )
