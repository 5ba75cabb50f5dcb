"""Multi-input report job with a manifest of per-file statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull, xxhash64

from termsieve.functions.text import distinct_terms
from termsieve.operators.counting import count_table, counts_from_table
from termsieve.operators.documents import (
    DOCUMENT_MARKER,
    explode_terms,
    join_term_lookup,
    with_document_marker,
)
from termsieve.operators.report import write_report
from termsieve.operators.selection import DEFAULT_TOP_K, select
from termsieve.sources.files import check_output_file
from termsieve.sources.review_files import classify_lines, parse_reviews, scan_lines
from termsieve.sources.scratch import materialize, release, supersede
from termsieve.sources.splits import repartition_if_needed
from termsieve.sources.stopwords import scan_stopwords
from termsieve.sources.versions import VersionedStore


def file_manifest(
    lines: DataFrame, top_terms: DataFrame, stopwords: DataFrame | None
) -> DataFrame:
    """Aggregate ``lines (source_file, line)`` to one row per file, without shuffling the text.

    Counts each file's lines, its documents and the documents containing any of ``top_terms``.
    Also sums the distinct terms per document, split into retained terms and removed stopwords.
    """
    term_lookup = top_terms.selectExpr("term", "true AS is_selected")
    if stopwords is not None:
        term_lookup = term_lookup.union(stopwords.selectExpr("term", "false"))
    tokenized = classify_lines(lines).select(
        "source_file",
        xxhash64("review_text").alias("text_key"),
        isnotnull("category").alias("is_document"),
        distinct_terms("review_text").alias("terms"),
    )
    postings = explode_terms(tokenized, with_document_marker("terms"))
    is_marker = col("term") == DOCUMENT_MARKER
    return (
        join_term_lookup(
            postings, materialize(term_lookup.distinct()), owner="text_key"
        )
        .groupBy("source_file", "text_key", "is_document")
        .agg(
            count_if(is_marker).alias("copies"),
            count_if(~is_marker).alias("pieces"),
            expr("count_if(NOT is_selected) AS stopped"),
            expr("any(is_selected) AS is_covered"),
        )
        .groupBy("source_file")
        .agg(
            expr("sum(copies) AS n_lines"),
            expr("sum(if(is_document, copies, 0)) AS n_docs"),
            expr("sum(if(is_covered, copies, 0)) AS covered_docs"),
            expr("sum(pieces - stopped) AS kept_terms"),
            expr("sum(stopped) AS stopped_terms"),
        )
    )


def multi_input_run_manifest(
    spark: SparkSession,
    input_paths: str,
    stopword_path: str | None,
    output_path: str,
    manifest_path: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write one report for comma-separated inputs, and a manifest of the files that were read.

    Returns the manifest, which has one row per file with at least one line. Each run publishes
    a new manifest version under ``manifest_path``, by default ``<output_path>.manifest``.
    """
    manifest_store = VersionedStore(spark, manifest_path or f"{output_path}.manifest")
    version = max(manifest_store.numbers(), default=0) + 1
    for target in (output_path, manifest_store.folder(version)):
        check_output_file(spark, target, input_paths, stopword_path)
    lines = repartition_if_needed(scan_lines(spark, input_paths))
    stopwords = scan_stopwords(spark, stopword_path)
    counts = materialize(count_table(parse_reviews(lines), stopwords))
    top_terms = supersede(counts, select(counts_from_table(counts), k))
    with manifest_store.publish(version) as staging_dir:
        file_manifest(lines, top_terms, stopwords).write.parquet(f"{staging_dir}/files")
        write_report(top_terms, output_path)
    release(top_terms)
    return manifest_store.read("files", version)
