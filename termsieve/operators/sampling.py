"""Exact-size stratified sampling that avoids sorting whole strata or shuffling document text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from termsieve.sources.scratch import materialize

_BUCKET_BITS = 16


def stratified_sample(
    documents: DataFrame, quotas: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample ``sample_docs`` documents from each category in ``quotas``, without replacement.

    Hashes each document's unique ``row_key`` and keeps the lowest hashes. A 65,536-bucket histogram
    of the hashes locates the bucket where a category reaches its quota, and only that bucket is
    sorted to find the cutoff hash. Neither step reads the document text.
    """
    hashed = documents.withColumn("lot", xxhash64("row_key", lit(seed)))
    keys = hashed.selectExpr(
        "category", "lot", f"shiftright(lot, {64 - _BUCKET_BITS}) AS bucket"
    )
    cutoff_buckets = materialize(
        keys.groupBy("category", "bucket")
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY category ORDER BY bucket) AS so_far"
        )
        .join(quotas, "category")
        .filter("so_far - count < sample_docs AND sample_docs <= so_far")
        .selectExpr("category", "bucket", "sample_docs - (so_far - count) AS wanted")
    )
    cutoffs = materialize(
        keys.join(cutoff_buckets, ["category", "bucket"])
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY category ORDER BY lot) AS place"
        )
        .filter("place = wanted")
        .selectExpr("category", "lot AS last_lot")
    )
    return (
        hashed.join(cutoffs, "category")
        .filter("lot <= last_lot")
        .select(*documents.columns)
    )
