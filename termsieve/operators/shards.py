"""Validate and merge count files from independently counted corpus shards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termsieve.operators.counting import COUNT_KEY
from termsieve.sources.count_files import classify_records
from termsieve.sources.scratch import materialize


def _sum_within_shards(lines: DataFrame) -> DataFrame:
    """Sum counts by shard and key, grouping each shard's malformed lines under a null ``kind``."""
    return (
        classify_records(lines.select("shard_id", "line"))
        .groupBy("shard_id", *COUNT_KEY)
        .agg(expr("sum(doc_count) AS doc_count"), expr("count(*) AS n_lines"))
    )


def merge_shards(lines: DataFrame) -> DataFrame:
    """Merge ``(shard_id, line)`` rows into one count table, with ``n_shards`` per key."""
    return (
        _sum_within_shards(lines)
        .filter("kind IS NOT NULL")
        .groupBy(*COUNT_KEY)
        .agg(expr("sum(doc_count) AS doc_count"), expr("count(*) AS n_shards"))
    )


def validate_shards(lines: DataFrame) -> DataFrame:
    """Validate ``(shard_id, line)`` rows and return one row of data quality metrics per shard.

    An orphan pair references a category with no size record; an oversize pair has a count above its
    category's size. A shard ``is_sound`` if it has neither, every line parses, and its category
    sizes sum to its corpus size. Duplicate keys are reported but do not fail validation.
    """
    counts = materialize(_sum_within_shards(lines))
    sizes = counts.filter("kind = 'c'").selectExpr(
        "shard_id", "category", "doc_count AS n_c"
    )
    metrics = [
        "sum(n_lines) AS n_lines",
        "sum(if(kind IS NULL, n_lines, 0L)) AS unreadable_lines",
        "count_if(kind IS NOT NULL AND n_lines > 1) AS repeated_keys",
        "sum(doc_count) FILTER (WHERE kind = 'n') AS n",
        "sum(if(kind = 'c', doc_count, 0L)) AS category_total",
        "count_if(kind = 't' AND n_c IS NULL) AS orphan_pairs",
        "count_if(kind = 't' AND doc_count > n_c) AS oversize_pairs",
    ]
    is_valid = (
        "n <=> category_total AND unreadable_lines + orphan_pairs + oversize_pairs = 0"
    )
    return (
        counts.join(sizes, ["shard_id", "category"], "left")
        .groupBy("shard_id")
        .agg(*map(expr, metrics))
        .withColumn("is_sound", expr(is_valid))
    )
