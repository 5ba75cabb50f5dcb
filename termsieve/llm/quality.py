"""Score document quality with a k-nearest-neighbour classifier in a latent semantic space.

Features are hashed counts of words, word shapes, word lengths and repetitions. A single pass over
the corpus computes their inverse document frequencies (IDF) and top singular vectors. The labelled
examples are projected into that space and broadcast, and every document is compared with all of
them in batches, so the corpus text is never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from termsieve.llm.batches import (
    to_list_array,
    from_list_array,
    select_id_and_text,
    map_chunks,
    offsets_to_group_ids,
    places,
    iter_chunks,
    sum_chunks,
)
from termsieve.llm.words import (
    is_first_in_group,
    mix,
    hash_trailing_ngrams,
    split_words,
)

WORD_CELLS = 256
SHAPE_CELLS = 224
LENGTH_CELLS = 28
REPEAT_CELLS = 4
FEATURES = WORD_CELLS + SHAPE_CELLS + LENGTH_CELLS + REPEAT_CELLS
BLOCK_ROWS = 128
TIE_TOLERANCE = 1e-9

# Word shapes map letters and digits to their character class and leave symbols unchanged.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
for _first, _last in (b"09", b"AZ", b"az", b"\x80\xff"):
    _BYTE_CLASS[_first : _last + 1] = _first


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def text_features(texts: pa.StringArray) -> np.ndarray:
    """Return the L2-normalized square roots of each text's feature counts."""
    words = split_words(texts)
    hashes = words.hashes()
    positions = places(words.bounds)
    word_shapes = np.zeros(len(hashes), np.uint64)
    for byte_idx in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        word_shapes = word_shapes << 8 | _BYTE_CLASS[words.data[byte_idx]]
    is_repeated_word = (hashes == np.roll(hashes, 1)) & (positions > 0)
    is_repeated_trigram = ~is_first_in_group(
        hash_trailing_ngrams(hashes, positions, 3), words.bounds
    )
    doc_idx = offsets_to_group_ids(words.bounds)

    def count_by_bucket(buckets: np.ndarray, n_buckets: int) -> np.ndarray:
        counts = np.bincount(
            doc_idx * n_buckets + buckets.astype(np.int64),
            minlength=len(texts) * n_buckets,
        )
        return counts.reshape(len(texts), n_buckets)

    counts = [
        count_by_bucket(hashes % WORD_CELLS, WORD_CELLS),
        count_by_bucket(mix(word_shapes) % SHAPE_CELLS, SHAPE_CELLS),
        count_by_bucket(
            np.minimum(words.ends - words.starts, LENGTH_CELLS) - 1, LENGTH_CELLS
        ),
        count_by_bucket(2 * is_repeated_trigram + is_repeated_word, REPEAT_CELLS),
    ]
    return _l2_normalize(np.sqrt(np.hstack(counts)))


def fit_latent_projection(docs: DataFrame, dimensions: int) -> np.ndarray:
    """Fit a matrix that applies IDF weights and projects onto the corpus's top singular vectors."""

    def compute_moments(chunk: pa.RecordBatch) -> np.ndarray:
        features = text_features(chunk["text"])
        return np.concatenate(
            [
                [len(features)],
                (features > 0).sum(axis=0),
                (features.T @ features).ravel(),
            ]
        )

    sums = sum_chunks(docs.select("text"), compute_moments, 1 + FEATURES + FEATURES**2)
    n_docs, doc_freq, gram = np.split(sums, [1, 1 + FEATURES])
    idf = 1 + np.log((1 + n_docs) / (1 + doc_freq))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram.reshape(FEATURES, FEATURES) * np.outer(idf, idf)
    )
    eigenvectors *= eigenvalues > TIE_TOLERANCE * eigenvalues[-1]
    return idf[:, None] * eigenvectors[:, -dimensions:]


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the label and text of up to ``max_examples`` documents, sampled by id hash."""
    valid_labels = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(avg("label").alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = docs.join(broadcast(sampled_labels), "doc_id")
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each vector's ``k`` nearest examples, with ties."""
    if not len(labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), labels.mean())
    kth = max(len(labels) - k, 0)
    for start in range(0, len(vectors), BLOCK_ROWS):
        similarities = vectors[start : start + BLOCK_ROWS] @ examples.T
        threshold = np.partition(similarities, kth, axis=1)[:, [kth]]
        similarities *= similarities >= np.maximum(
            threshold - TIE_TOLERANCE, TIE_TOLERANCE
        )
        total_weight = similarities.sum(axis=1)
        block_scores = scores[start : start + BLOCK_ROWS]
        np.divide(
            similarities @ labels,
            total_weight,
            out=block_scores,
            where=total_weight > 0,
        )
    return scores.round(9)


def quality_score(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    dimensions: int = 64,
    max_examples: int = 8192,
) -> Column:
    """Fit on ``labels (doc_id, label)`` and return a column that scores ``text`` from 0 to 1.

    At most ``max_examples`` labelled documents are used. Labels other than 0 and 1, and labels
    with unknown or null ids, are ignored. Multiple labels for the same id are averaged.

    A score depends only on the full text, so duplicate rows get the same score. Neighbours tied at
    the cutoff are all included. Text that is null or has no words scores 0. Text with no similar
    example gets the mean example label, or 0.5 if there are no examples.
    """
    docs = select_id_and_text(docs)
    projection = fit_latent_projection(docs, dimensions)
    embedding_dim = projection.shape[1]

    def embed(texts: pa.StringArray) -> np.ndarray:
        return _l2_normalize(text_features(texts) @ projection)

    def embed_examples(chunk: pa.RecordBatch) -> list:
        offsets = np.arange(len(chunk) + 1) * embedding_dim
        return [to_list_array(offsets, embed(chunk["text"]).ravel()), chunk["label"]]

    examples = sample_labelled_examples(docs, labels, max_examples)
    train_set = map_chunks(
        examples, embed_examples, "vector array<double>, label double"
    ).toArrow()
    broadcast_examples = docs.sparkSession.sparkContext.broadcast(
        (
            from_list_array(train_set["vector"])[1].reshape(-1, embedding_dim),
            train_set["label"].to_numpy(),
        )
    )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for chunk in iter_chunks([pa.record_batch({"text": texts})]):
            vectors = embed(chunk["text"])
            scores.append(
                predict_knn(vectors, *broadcast_examples.value, neighbours)
                * vectors.any(axis=1)
            )
        return pa.array(np.concatenate(scores))

    return score(col("text").cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return ``(doc_id, score)`` per row. See :func:`quality_score` for options and edge cases."""
    return select_id_and_text(docs).select(
        "doc_id", quality_score(docs, labels, **options).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = 0.5, **options
) -> DataFrame:
    """Return the rows with a quality score of at least ``min_score``, keeping all columns."""
    return docs.filter(quality_score(docs, labels, **options) >= min_score)
