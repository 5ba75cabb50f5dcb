"""Readers for tables stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.documents import (
    count_duplicates,
    drop_duplicate_reviews,
    filter_labelled,
    project_documents,
)
from termsieve.sources.scratch import materialize
from termsieve.sources.splits import repartition_if_needed
from termsieve.sources.stopwords import parse_stopwords

# Schemas of the columns the jobs read. Timestamps are UTC regardless of the session time zone.
TABLES = {
    "reviews": """review_id bigint, reviewer_id string, product_id string, category string,
        review_text string, rating int, helpful_votes int, reviewed_at timestamp_ntz,
        received_at timestamp_ntz""",
    "review_edits": """edit_id bigint, review_id bigint, edit_kind string, category string,
        review_text string, edited_at timestamp_ntz""",
    "review_lines": "line_id bigint, source_file string, line string, received_at timestamp_ntz",
    "count_lines": "shard_id bigint, line string",
    "stopword_lines": "line string",
    "category_departments": "category string, department string",
    "documents": "doc_id bigint, text string, lang string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema in ``TABLES``, or with all columns if it is not listed."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stopwords ``(term)`` from the ``stopword_lines`` table."""
    return parse_stopwords(read_table(spark, data_dir, "stopword_lines"))


def as_documents(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Project batch or streaming reviews to ``(review_id, *extra_cols, category, text)``."""
    return project_documents(
        reviews, "review_text", "category", ["review_id", *extra_cols]
    )


def _all_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    df = read_table(spark, data_dir, "reviews")
    if "row_key" in extra_cols:
        path_expr = "substring_index(_metadata.file_path, '/reviews.parquet', -1)"
        df = df.selectExpr(
            "*", f"xxhash64(review_id, {path_expr}, _metadata.row_index) AS row_key"
        )
    return as_documents(repartition_if_needed(df), *extra_cols)


def load_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load all labelled rows of ``reviews`` as documents, including duplicates.

    ``extra_cols`` may include ``row_key``, a surrogate key that distinguishes duplicate rows. It
    is derived from the row's position in its file, so it is deterministic across task retries.
    """
    return filter_labelled(_all_documents(spark, data_dir, *extra_cols))


def load_reviews(
    spark: SparkSession, data_dir: str, *extra_cols: str, labelled: bool = True
) -> DataFrame:
    """Load either the labelled or the unlabelled reviews, deduplicated by ``review_id`` only."""
    df = _all_documents(spark, data_dir, *extra_cols, "row_key")
    df = (
        filter_labelled(df)
        if labelled
        else df.filter("category IS NULL OR category = ''")
    )
    return drop_duplicate_reviews(
        df, materialize(count_duplicates(df).filter("copies > 1"))
    )
