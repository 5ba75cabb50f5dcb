"""Tagging of incoming reviews with the category whose selected terms match best."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from termsieve.functions.text import distinct_terms
from termsieve.operators.documents import (
    DOCUMENT_MARKER,
    explode_terms,
    join_term_lookup,
    with_document_marker,
)
from termsieve.sources.tables import as_documents
from termsieve.sources.versions import VersionedStore
from termsieve.streaming.batches import start_deduplicated


def tag_reviews(reviews: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Tag each review with the category that has the most keyword matches.

    Takes deduplicated ``(review_id, text)`` rows and returns ``(review_id, tag, hits)``.
    A category's keywords are its selected terms that are overrepresented in it. Ties are broken
    by category name, and reviews with no matches get a null tag. Counting and ranking share one
    shuffle and one sort, over one row per keyword match plus one marker row per review.
    """
    keywords = term_lists.filter("excess > 0").selectExpr("term", "category AS tag")
    return (
        join_term_lookup(
            explode_terms(reviews, with_document_marker(distinct_terms())), keywords
        )
        .filter(isnotnull("tag") | (col("term") == DOCUMENT_MARKER))
        .select("review_id", "tag")
        .repartition("review_id")
        .withColumn("hits", count("tag").over(Window.partitionBy("review_id", "tag")))
        .groupBy("review_id")
        .agg(expr("min_by(tag, struct(-hits, tag)) AS tag"), expr("max(hits) AS hits"))
    )


def start_tagging(
    reviews: DataFrame, lists_path: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write one tag per streamed review, labelled or not, using the term lists at ``lists_path``."""
    term_lists = reviews.sparkSession.read.parquet(lists_path)

    def write_batch(batch: DataFrame, folder: str) -> None:
        tag_reviews(batch, term_lists).write.parquet(f"{folder}/tags")

    documents = as_documents(reviews).drop("category")
    return start_deduplicated(documents, output, write_batch, interval)


def stored_tags(spark: SparkSession, output: str) -> DataFrame:
    """Read the tags from all committed batches."""
    return VersionedStore(spark, output).read_all("tags")
