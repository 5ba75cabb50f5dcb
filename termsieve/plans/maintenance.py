"""Jobs that ingest raw lines, merge and validate stored counts, and apply review edits.

Jobs that persist data take an ``output`` directory. If it is omitted, they write to scratch
storage, which lasts for the lifetime of the application.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.counting import COUNT_KEY
from termsieve.operators.shards import merge_shards, validate_shards
from termsieve.sources.count_files import scan_counts, scan_shard_lines, write_counts
from termsieve.sources.files import new_folder
from termsieve.sources.review_files import to_ingested_rows, scan_new_files
from termsieve.sources.scratch import materialize, scratch_path
from termsieve.sources.splits import repartition_if_needed
from termsieve.sources.stopwords import scan_stopwords
from termsieve.sources.tables import load_stopwords, read_table
from termsieve.stores.file_counts import FileCountStore
from termsieve.stores.reviews import CountedReviewStore, ReviewStore

log = logging.getLogger(__name__)


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write raw review lines to a new table partitioned by ``status``, and return it.

    The ``status=accepted`` partition holds the parsed categories and texts. The other partitions
    preserve each rejected line verbatim.
    """
    ingested = to_ingested_rows(lines)
    with new_folder(lines.sparkSession, output) as staging_dir:
        ingested.write.partitionBy("status").parquet(staging_dir)
    return lines.sparkSession.read.schema(ingested.schema).parquet(output)


def ingest_review_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse ``review_lines`` into labelled texts, recording a status for every rejected line."""
    lines = repartition_if_needed(read_table(spark, data_dir, "review_lines"))
    ingested = ingest_lines(lines, output or scratch_path(spark, "ingested"))
    return ingested.select(
        "line_id", "source_file", "status", "category", "review_text"
    )


def merge_count_shards(
    spark: SparkSession, shard_paths: Sequence[str], output_path: str
) -> DataFrame:
    """Merge count shards, one directory each, into a new directory that is ready for scoring.

    Returns the merged count table, where ``n_shards`` is the number of shards containing the key.
    """
    merged = materialize(merge_shards(scan_shard_lines(spark, shard_paths)))
    write_counts(merged, output_path)
    return merged


def validate_count_files(spark: SparkSession, shard_paths: Sequence[str]) -> DataFrame:
    """Validate count shards, one directory each, before they are merged or scored."""
    return validate_shards(scan_shard_lines(spark, shard_paths))


def validate_count_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each shard of ``count_lines`` for malformed records and inconsistent totals."""
    return validate_shards(read_table(spark, data_dir, "count_lines"))


def upsert_new_file_counts(
    spark: SparkSession,
    input_path: str,
    stopword_path: str | None,
    store_path: str,
    start_from: str | None = None,
) -> DataFrame:
    """Upsert counts from unprocessed review files into a stored count table, and return it.

    Processed files are tracked by path and never reopened, so the job can be rerun on a growing
    directory. A new store is initialized from the count files at ``start_from``, or starts empty.
    """
    store = FileCountStore(spark, store_path, scan_stopwords(spark, stopword_path))
    store.start(scan_counts(spark, start_from) if start_from else None)
    batches = scan_new_files(spark, input_path, known=store.files())
    log.info("counted %d new files", sum(map(store.absorb, batches)))
    return store.counts()


def apply_review_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the ``review_edits`` change feed to the stored reviews, and return them."""
    store = ReviewStore(spark, output or scratch_path(spark, "reviews"))
    store.start(read_table(spark, data_dir, "reviews"))
    store.apply(read_table(spark, data_dir, "review_edits"))
    return store.reviews()


def count_changes_from_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the ``review_edits`` change feed to the stored counts, and return the changed keys."""
    store_path = output or scratch_path(spark, "counted-reviews")
    store = CountedReviewStore(spark, store_path, load_stopwords(spark, data_dir))
    store.start(read_table(spark, data_dir, "reviews"))
    if store.apply(read_table(spark, data_dir, "review_edits")):
        return store.last_count_changes()
    empty_counts = store.counts().limit(0)
    return empty_counts.selectExpr(
        *COUNT_KEY, "0L AS old_count", "0L AS new_count", "0L AS delta"
    )
