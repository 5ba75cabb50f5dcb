"""Streaming jobs that maintain running counts and the report derived from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termsieve.operators.counting import count_table, counts_from_table, merge_counts
from termsieve.operators.documents import filter_labelled
from termsieve.operators.report import write_report
from termsieve.operators.selection import DEFAULT_TOP_K, select
from termsieve.sources.files import check_output_file
from termsieve.sources.review_files import parse_reviews, watch_files
from termsieve.sources.scratch import store
from termsieve.sources.stopwords import scan_stopwords
from termsieve.sources.tables import as_documents
from termsieve.sources.versions import VersionedStore
from termsieve.streaming.batches import (
    FILES_PER_BATCH,
    start_deduplicated,
    start_versioned,
)

BATCHES_PER_TOTAL = 20


def running_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the count table as of the last committed batch."""
    versions = VersionedStore(spark, output)
    base_version, *delta_versions = versions.since_last("counts")
    counts = versions.read("counts", base_version)
    return (
        merge_counts(counts, versions.read_all("added", delta_versions))
        if delta_versions
        else counts
    )


def _update_running_counts(
    documents: DataFrame, folder: str, output: str, stopwords: DataFrame | None
) -> DataFrame:
    """Write a batch's counts and return the updated running counts.

    Most batches write only their deltas to ``added``. A full ``counts`` snapshot is written every
    ``BATCHES_PER_TOTAL`` batches, which keeps both writes and reads cheap.
    """
    spark = documents.sparkSession
    deltas = count_table(documents, stopwords)
    committed_versions = VersionedStore(spark, output).numbers()
    if not committed_versions:
        return store(deltas, f"{folder}/counts")
    if (committed_versions[-1] + 1) % BATCHES_PER_TOTAL == 0:
        return store(
            merge_counts(running_counts(spark, output), deltas), f"{folder}/counts"
        )
    return merge_counts(running_counts(spark, output), store(deltas, f"{folder}/added"))


def start_distinct_counts(
    reviews: DataFrame,
    stopwords: DataFrame | None,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the count table for an at-least-once review stream, counting each review once."""
    documents = filter_labelled(as_documents(reviews))
    write_batch = partial(_update_running_counts, output=output, stopwords=stopwords)
    return start_deduplicated(documents, output, write_batch, interval)


def start_report_refresh(
    spark: SparkSession,
    input_path: str,
    stopword_path: str | None,
    output_path: str,
    state_path: str,
    k: int = DEFAULT_TOP_K,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch a folder for new review files and overwrite the report after each batch.

    The running counts and term lists are stored in ``state_path``.
    """
    check_output_file(spark, output_path, input_path, stopword_path)

    def write_batch(documents: DataFrame, folder: str) -> None:
        stopwords = scan_stopwords(documents.sparkSession, stopword_path)
        counts = _update_running_counts(documents, folder, state_path, stopwords)
        select(counts_from_table(counts), k).write.parquet(f"{folder}/lists")

    def refresh_report() -> None:
        write_report(VersionedStore(spark, state_path).read("lists"), output_path)

    documents = parse_reviews(watch_files(spark, input_path, files_per_batch))
    return start_versioned(documents, state_path, write_batch, interval, refresh_report)
