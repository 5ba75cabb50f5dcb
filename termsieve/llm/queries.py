"""Jobs that run each operator over a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2

from termsieve.llm.bpe import encode_documents, read_ranks
from termsieve.llm.decontamination import mark_contaminated
from termsieve.llm.jaccard import cluster_near_duplicates
from termsieve.llm.language_id import fit_language_model, predict_languages
from termsieve.llm.language_model import score_documents
from termsieve.llm.licenses import scan_licenses
from termsieve.llm.neighbours import build_index, search_to_recall
from termsieve.llm.quality import score_quality
from termsieve.llm.repeated_spans import cut_repeated_spans
from termsieve.llm.wrappers import extract_main_text
from termsieve.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, label)`` training rows, excluding the held-out third of ``labels``."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    return labels.select("doc_id", col("quality").alias("label"))


def multilingual_ranks(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> dict[bytes, int]:
    """Load the ``RANKS_FILE`` vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return read_ranks(spark, f"{directory}/{RANKS_FILE}")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, quality_labels(spark, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _in_fold(1, 3), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = predict_languages(
        docs, fit_language_model(docs.filter(~_in_fold(2, 4)))
    )
    return predictions.select("doc_id", _in_fold(2, 4), "lang_pred", "score")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram score and perplexity from leave-one-out counts."""
    scores = score_documents(read_table(spark, data_dir, "documents"))
    names = ["unknown_words", "unigram_matches", "bigram_matches", "trigram_matches"]
    match_columns = {name: col("matches")[length] for length, name in enumerate(names)}
    return scores.withColumns(match_columns).drop("matches")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed."""
    return cut_repeated_spans(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``benchmark`` items each document contains, verbatim or re-parameterised."""
    docs = read_table(spark, data_dir, "documents")
    return mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    ranks = multilingual_ranks(spark, tokenizer_dir)
    return encode_documents(docs, ranks, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, with measured recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_to_recall(
        build_index(vectors), vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
