"""Helpers for running streaming queries with exactly-once micro-batch semantics.

Each job stores its checkpoint inside its output folder, so the two stay in sync. A job processes
the available data and stops, unless it is given a trigger ``interval`` such as ``"1 minute"``.
Restarting it with the same folder resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, monotonically_increasing_id, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termsieve.operators.documents import count_duplicates, drop_duplicate_reviews
from termsieve.sources.scratch import is_local, materialize, release, session_defaults
from termsieve.sources.versions import VersionedStore

FILES_PER_BATCH = 1000

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB state store settings.

    Review IDs are never evicted, so their state is kept on disk instead of on the heap.
    """
    settings = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def build_stream_writer(
    stream: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer for ``stream`` with its checkpoint location and trigger configured."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.trigger(**trigger)


def start_versioned(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    after_batch: Callable[[], None] = lambda: None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits one version to ``output`` per micro-batch.

    ``write_batch`` writes the version's tables to the given folder, and is skipped when an already
    committed batch is replayed. ``after_batch`` runs in either case, so it must be idempotent.
    """
    versions = VersionedStore(stream.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if versions.has(batch_id):
            # Stateful operators only commit their state once the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with versions.publish(batch_id) as folder:
                write_batch(batch, folder)
        after_batch()

    with session_defaults(stream.sparkSession, _state_settings(stream.sparkSession)):
        writer = build_stream_writer(stream, output, interval).outputMode(mode)
        return writer.foreachBatch(process_batch).start()


def start_deduplicated(
    reviews: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_versioned`, but deduplicate by ``review_id`` with no limit on lateness.

    The state store holds an occurrence count per ID and no review text. Partial aggregation
    prevents skew from heavily duplicated reviews. A review is new if all of its occurrences so
    far are in the current batch.
    """

    def write_new_reviews(batch: DataFrame, folder: str) -> None:
        batch.persist()
        is_review = isnull("deliveries")
        keyed = batch.filter(is_review | (col("deliveries") > 1))
        keyed = keyed.withColumn(
            "row_key", when(is_review, monotonically_increasing_id())
        )
        review_rows = keyed.filter(is_review).drop("deliveries")
        kept_row_expr = "if(copies = total, kept_row, NULL) AS kept_row"
        duplicates = count_duplicates(keyed, F.max("deliveries").alias("total")).filter(
            "total > 1"
        )
        duplicates = materialize(
            duplicates.selectExpr("review_id", "copies", kept_row_expr)
        )
        try:
            write_batch(drop_duplicate_reviews(review_rows, duplicates), folder)
        finally:
            release(duplicates)
            batch.unpersist()

    occurrence_counts = reviews.groupBy("review_id").agg(expr("count(*) AS deliveries"))
    reviews_and_counts = reviews.unionByName(
        occurrence_counts, allowMissingColumns=True
    )
    return start_versioned(
        reviews_and_counts, output, write_new_reviews, interval, mode="update"
    )
