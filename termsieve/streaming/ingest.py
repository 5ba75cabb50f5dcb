"""Streaming ingestion of raw review lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from termsieve.sources.review_files import to_ingested_rows
from termsieve.streaming.batches import build_stream_writer


def start_ingest(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of ``(source_file, line)`` rows to the table ``<output>/lines``.

    The ``status=accepted`` partition holds parsed categories and texts; the others hold skipped
    lines verbatim. Spark's file sink commits all partitions atomically, exactly once.
    """
    writer = build_stream_writer(to_ingested_rows(lines), output, interval)
    return writer.partitionBy("status").format("parquet").start(f"{output}/lines")


def line_status_counts(spark: SparkSession, output: str) -> DataFrame:
    """Count ingested lines by file and status, returning ``(source_file, status, n_lines)``."""
    lines = spark.read.schema("source_file string, status string").parquet(
        f"{output}/lines"
    )
    return lines.groupBy("source_file", "status").agg(expr("count(*) AS n_lines"))
