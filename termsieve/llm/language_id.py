"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the
trenches", 2013), whose elastic-net penalty leaves most of them at exactly zero. In each epoch,
every shard of examples is trained in its own task and the resulting states are averaged. A fifth
of the examples is held out to calibrate the probabilities by temperature scaling.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from termsieve.llm.batches import (
    to_list_array,
    from_list_array,
    select_id_and_text,
    map_chunks,
    offsets_to_group_ids,
    run_starts,
    sum_chunks,
)
from termsieve.sources.scratch import materialize, release

UNDETERMINED = "und"
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
SHARDS = 4

_EXAMPLES_SCHEMA = "draw bigint, label int, features array<int>, weights array<float>"


@dataclass(frozen=True)
class FtrlParams:
    """Settings for the learning rate ``alpha / (beta + sqrt(squared gradients))`` and penalties."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised, linearised loss."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, x: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (``z`` and the summed squared gradients) in place with one example."""
        z, squares = state[:, features]
        weights = self.weights(z, squares)
        error = _softmax(x @ weights)
        error[label] -= 1
        gradient = np.outer(x, error)
        new_squares = squares + gradient**2
        z += gradient - (np.sqrt(new_squares) - np.sqrt(squares)) / self.alpha * weights
        state[:, features] = z, new_squares


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per hashed n-gram and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def count_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed character 1- to 3-grams per text as CSR ``(offsets, features, counts)``.

    Letters are lowercased and all other characters are treated as spaces. A text without letters
    has no n-grams.
    """
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "", "  ")
    chars = np.frombuffer(
        "".join(["  ", *padded.to_pylist()]).encode("utf-32-le"), "<u4"
    )
    chars = chars * np.strings.isalpha(chars.view("<U1"))
    row_bits = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    row_bits = np.repeat(row_bits, pc.utf8_length(padded).to_numpy())
    is_letter = chars[2:] > 0
    near_letter = is_letter | (chars[1:-1] > 0)
    hashes = np.zeros(len(row_bits), np.uint32)
    keys = []
    for lag, mask in enumerate([is_letter, near_letter, near_letter]):
        hashes = (hashes ^ hashes >> 15) + chars[2 - lag : len(chars) - lag]
        hashes *= 0x9E3779B1
        keys.append((row_bits | hashes >> 32 - FEATURE_BITS)[mask])
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    text_idx, features = np.divmod(keys[starts].astype(np.int64), FEATURES)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return offsets, features, np.diff(starts, append=len(keys))


def _tf_idf(
    texts: pa.StringArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, features, counts = count_ngrams(texts)
    x = (1 + np.log(counts)) * idf[features]
    text_idx = offsets_to_group_ids(offsets)
    return offsets, features, x / np.sqrt(np.bincount(text_idx, x * x))[text_idx]


def _logits(
    offsets: np.ndarray, features: np.ndarray, x: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    text_idx = offsets_to_group_ids(offsets)
    sums = [
        np.bincount(text_idx, x * column[features], len(offsets) - 1)
        for column in weights.T
    ]
    return np.column_stack(sums)


def _sparse_rows(examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        *from_list_array(examples["features"]),
        from_list_array(examples["weights"])[1],
    )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, ftrl: FtrlParams
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state`` and return the averaged state."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        local_state = broadcast_state.value.copy()
        offsets, features, x = _sparse_rows(shard)
        for (start, end), label in zip(pairwise(offsets), shard["label"].to_pylist()):
            ftrl.learn(local_state, features[start:end], x[start:end], label)
        delta = (local_state - broadcast_state.value).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    deltas = examples.groupBy("shard").applyInArrow(
        train_shard, "cell bigint, change float"
    )
    sums = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    broadcast_state.unpersist()
    delta = np.bincount(sums["cell"].to_numpy(), sums["change"].to_numpy(), state.size)
    return state + np.float32(delta / SHARDS).reshape(state.shape)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss, by bisection on the loss gradient.

    Labels are smoothed with one pseudo-observation; otherwise perfectly classified examples would
    drive the temperature to zero.
    """
    n, n_classes = logits.shape
    if not n or n_classes == 1:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n + 1 / n_classes) / (n + 1)
    low, high = 1e-2, 1e2
    while high > low * 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _calibrate(examples: DataFrame, weights: np.ndarray) -> float:
    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        logits = _logits(*_sparse_rows(batch), weights)
        return pa.record_batch(
            {"label": batch["label"], "logits": list(logits.astype(float))}
        )

    schema = "label int, logits array<double>"
    scored = examples.mapInArrow(
        lambda batches: map(score_batch, batches), schema
    ).toArrow()
    logits = from_list_array(scored["logits"])[1].reshape(-1, weights.shape[1])
    return fit_temperature(logits, scored["label"].to_numpy())


def fit_language_model(
    labelled: DataFrame, max_examples: int = 12_000, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Fit a model on the ``(text, lang)`` rows that have a language and at least one letter.

    Document frequencies are computed over all such rows. The weights are fitted on a hash-based
    stratified sample of at most ``max_examples`` rows, in which each language gets an equal share,
    or all its rows if it has fewer. With no valid rows, the model always predicts ``und``.
    """
    df = labelled.select(col("text").cast("string"), col("lang").cast("string"))
    df = df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        df.groupBy("lang").count().orderBy("lang").limit(max_examples + 1).collect()
    )
    if len(lang_counts) > max_examples:
        raise ValueError("max_examples must be at least the number of languages")
    if not lang_counts:
        return LanguageModel(
            [UNDETERMINED], np.ones(FEATURES), np.zeros((FEATURES, 1)), 1.0
        )
    languages = list(lang_counts)

    def count_doc_freq(chunk: pa.RecordBatch) -> np.ndarray:
        return np.bincount(count_ngrams(chunk["text"])[1], minlength=FEATURES)

    doc_freq = sum_chunks(df.select("text"), count_doc_freq, FEATURES)
    idf = 1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_freq))

    def build_examples(chunk: pa.RecordBatch) -> list:
        offsets, features, x = _tf_idf(chunk["text"], idf)
        vectors = to_list_array(offsets, np.int32(features)), to_list_array(
            offsets, np.float32(x)
        )
        return [
            chunk["draw"],
            pc.index_in(chunk["lang"], pa.array(languages)),
            *vectors,
        ]

    df = df.withColumn("draw", shiftrightunsigned(xxhash64("text", "lang"), 1))
    count_map = map_from_arrays(
        lit(languages), lit(list(map(float, lang_counts.values())))
    )
    ranked_keys = (
        df.select("draw", "lang")
        .distinct()
        .orderBy(col("draw") * count_map[col("lang")])
    )
    sample = df.join(
        broadcast(ranked_keys.limit(max_examples)), ["draw", "lang"], "semi"
    ).distinct()
    examples = map_chunks(sample, build_examples, _EXAMPLES_SCHEMA)
    examples = examples.withColumn("draw", xxhash64("draw"))
    examples = materialize(examples.withColumn("shard", pmod("draw", lit(SHARDS + 1))))

    state = np.zeros((2, FEATURES, len(languages)), np.float32)
    for _ in range(ftrl.epochs):
        state = _train_epoch(examples.filter(col("shard") < SHARDS), state, ftrl)
    weights = ftrl.weights(*state)
    temperature = _calibrate(examples.filter(col("shard") == SHARDS), weights)
    release(examples)
    return LanguageModel(languages, idf, weights, temperature)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` per row, where ``score`` is a calibrated probability.

    Predictions depend only on the full text, so duplicate rows get the same result. A text that is
    null or has no letters is labelled ``und`` with score 0. Ties are broken by language name in
    ascending order. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    temperature = model.temperature

    def predict(chunk: pa.RecordBatch) -> list:
        idf, weights = broadcast_model.value
        offsets, features, x = _tf_idf(chunk["text"], idf)
        probs = _softmax(_logits(offsets, features, x, weights) / temperature)
        predicted = labels[np.where(np.diff(offsets) > 0, probs.argmax(axis=1), -1)]
        return [
            chunk["doc_id"],
            predicted,
            probs.max(axis=1) * (predicted != UNDETERMINED),
        ]

    return map_chunks(
        select_id_and_text(docs),
        predict,
        "doc_id bigint, lang_pred string, score double",
    )
