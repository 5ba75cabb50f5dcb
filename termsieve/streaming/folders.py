"""Entry points that run the streaming jobs on file sources.

The underlying jobs accept any streaming DataFrame, so they also work with other sources.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termsieve.operators.selection import DEFAULT_TOP_K
from termsieve.sources.review_files import watch_files
from termsieve.sources.stopwords import scan_stopwords
from termsieve.sources.tables import TABLES
from termsieve.streaming.batches import FILES_PER_BATCH
from termsieve.streaming.counts import start_distinct_counts
from termsieve.streaming.edits import SelectionStore, start_applying_edits
from termsieve.streaming.ingest import start_ingest
from termsieve.streaming.tagging import start_tagging
from termsieve.streaming.weekly import MAX_DELAY_HOURS, start_weekly_counts


def _read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def watch_lines(
    spark: SparkSession,
    input_path: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest incoming review files, storing both accepted and skipped lines."""
    return start_ingest(
        watch_files(spark, input_path, files_per_batch), output, interval
    )


def watch_counts(
    spark: SparkSession,
    input_path: str,
    stopword_path: str | None,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running counts for incoming Parquet reviews, deduplicated by review ID."""
    reviews = _read_parquet_stream(spark, input_path, "reviews", files_per_batch)
    return start_distinct_counts(
        reviews, scan_stopwords(spark, stopword_path), output, interval
    )


def watch_weeks(
    spark: SparkSession,
    input_path: str,
    lists_path: str,
    output: str,
    max_delay_hours: int = MAX_DELAY_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Compute weekly counts of previously selected terms in incoming Parquet reviews."""
    reviews = _read_parquet_stream(spark, input_path, "reviews", files_per_batch)
    term_lists = spark.read.parquet(lists_path)
    return start_weekly_counts(reviews, term_lists, output, max_delay_hours, interval)


def watch_tags(
    spark: SparkSession,
    input_path: str,
    lists_path: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Tag incoming Parquet reviews with the category whose stored term list matches best."""
    reviews = _read_parquet_stream(spark, input_path, "reviews", files_per_batch)
    return start_tagging(reviews, lists_path, output, interval)


def watch_edits(
    spark: SparkSession,
    reviews_path: str,
    edits_path: str,
    stopword_path: str | None,
    output: str,
    k: int = DEFAULT_TOP_K,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the term lists for a Parquet review table as edits arrive."""
    selection_store = SelectionStore(
        spark, output, scan_stopwords(spark, stopword_path), k
    )
    selection_store.start(spark.read.parquet(reviews_path))
    edits = _read_parquet_stream(spark, edits_path, "review_edits", files_per_batch)
    return start_applying_edits(edits, selection_store, interval)
