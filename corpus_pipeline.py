"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory, which also contains the quality ``labels`` and ``benchmark``.

Every stage but the last preserves all input columns, regardless of their names or null values.
Empty input produces empty output. Texts are processed without truncation, and identical rows are
either all kept or all dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from termsieve.llm.bpe import encode_documents
from termsieve.llm.decontamination import drop_contaminated
from termsieve.llm.jaccard import drop_near_duplicates
from termsieve.llm.quality import filter_by_quality
from termsieve.llm.queries import multilingual_ranks, quality_labels
from termsieve.llm.repeated_spans import remove_repeated_spans
from termsieve.sources.scratch import supersede
from termsieve.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality.

    Null and empty texts are dropped; a tied vote keeps the document.
    """
    return filter_by_quality(docs, quality_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Rows with a null id or no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans after their first occurrence and drop documents left empty.

    Null and empty texts are also dropped. No spans are removed from rows with a null id.
    """
    cleaned_df = remove_repeated_spans(docs).filter("text != ''")
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; rows with a null id or text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids)`` per document; null or empty text has no tokens."""
    return encode_documents(docs, multilingual_ranks(spark))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_copies),
    ("repeated_spans", cut_repeats),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = supersede(docs, stage(spark, docs, sf_dir))
    return docs
