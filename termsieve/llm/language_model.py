"""Score documents with a Stupid Backoff n-gram language model trained on the same corpus.

Each word scores ``count(n-gram) / count(context)`` for the longest observed n-gram ending at that
word, multiplied by ``backoff`` once per backoff step from the full order (Brants et al.,
"Large language models in machine translation", 2007). The count tables are hash-partitioned and
joined to each document's n-grams, and the log scores are summed per document.

Scoring is leave-one-out: a document's own n-grams are subtracted from the counts. Otherwise every
n-gram would count as observed, and gibberish would score highest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log10,
    sign,
    try_divide,
    when,
)

from termsieve.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    places,
    iter_chunks,
)
from termsieve.llm.corpus_counts import Ngrams, join_corpus_counts
from termsieve.llm.words import argsort_within_groups, hash_trailing_ngrams, split_words
from termsieve.sources.scratch import materialize

_SUMS = """doc_id bigint, trains boolean, n_words bigint, log_counts double, openings bigint,
    matches array<bigint>"""


def _explode_ngrams(block: pa.Table, order: int) -> Ngrams:
    """Hash the n-grams of length 1 to ``order`` that end at each word."""
    hashes, doc_lengths = [], []
    for chunk in iter_chunks(block.to_batches()):
        words = split_words(pc.ascii_lower(chunk["text"]))
        hashes.append(words.hashes())
        doc_lengths.append(np.diff(words.bounds))
    hashes, doc_lengths = np.concatenate(hashes), np.concatenate(doc_lengths)
    positions = places(sizes_to_offsets(doc_lengths))
    ngrams = [hash_trailing_ngrams(hashes, positions, n) for n in range(1, order + 1)]
    return Ngrams(
        ngrams,
        sizes_to_offsets(doc_lengths),
        np.repeat(block["trains"].to_numpy(), doc_lengths),
    )


def _sum_per_document(
    block: pa.Table, ngrams: Ngrams, counts: list[np.ndarray]
) -> list:
    """Aggregate leave-one-out n-gram statistics per document into the ``_SUMS`` columns.

    The empty context and the start-of-document context need corpus-wide totals, so this only
    records how often each is used, in ``matches[:2]`` and ``openings`` respectively.
    """
    for hashes, count in zip(ngrams.hashes, counts):
        sort_idx, run_offsets = argsort_within_groups(hashes, ngrams.bounds)
        count[sort_idx] -= (
            np.repeat(np.diff(run_offsets), np.diff(run_offsets)) * ngrams.counted
        )
    doc_idx = offsets_to_group_ids(ngrams.bounds)
    is_first_word = places(ngrams.bounds) == 0
    match_order = np.int8(counts[0] > 0)
    ratio = np.maximum(counts[0], 1.0)
    for n in range(2, len(counts) + 1):
        seen = np.flatnonzero(counts[n - 1] > 0)
        context_counts = np.where(
            is_first_word[seen], 1, np.maximum(counts[n - 2][seen - 1], 1)
        )
        match_order[seen], ratio[seen] = n, counts[n - 1][seen] / context_counts
    n_docs, n_bins = len(block), len(counts) + 1
    matches = np.bincount(doc_idx * n_bins + match_order, minlength=n_docs * n_bins)
    return [
        block["doc_id"],
        block["trains"],
        np.diff(ngrams.bounds),
        np.bincount(doc_idx, np.log10(ratio), n_docs),
        np.bincount(doc_idx[is_first_word & (match_order > 1)], minlength=n_docs),
        to_list_array(np.arange(n_docs + 1) * n_bins, matches),
    ]


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    train: Column | None = None,
    **join_options
) -> DataFrame:
    """Return ``(doc_id, n_words, log10_score, perplexity, matches)`` for every row.

    Text is split on ASCII whitespace, lowercased (A-Z only) and padded at the start. Counts come
    from the rows where ``train`` is true (all rows by default). ``matches[n]`` is the number of
    words whose longest observed n-gram has length ``n``. Out-of-vocabulary words get a count of 1.
    ``join_options`` is passed to :func:`join_corpus_counts` and does not affect the result.

    Null or empty text scores 0 and has null perplexity. Ids are passed through without
    deduplication, so duplicate rows contribute to each other's counts. Empty input returns no rows.
    """
    is_train = lit(True) if train is None else coalesce(train, lit(False))
    input_df = docs.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        is_train.alias("trains"),
    )
    doc_stats = materialize(
        join_corpus_counts(
            input_df,
            lambda block: _explode_ngrams(block, order),
            _sum_per_document,
            _SUMS,
            **join_options
        )
    )
    train_words = when(col("trains"), col("n_words")).otherwise(0)
    train_docs = sign(train_words)
    total_words, total_docs = doc_stats.agg(
        F.sum(train_words), F.sum(train_docs)
    ).first()

    def log_leave_one_out(total: float | None, doc_contribution: Column) -> Column:
        return log10(greatest(lit(total or 0) - doc_contribution, lit(1)))

    matches = col("matches")
    backoff_steps = sum(matches[n] * (order - max(n, 1)) for n in range(order))
    score = (
        col("log_counts")
        + backoff_steps * log10(lit(backoff))
        - (matches[0] + matches[1]) * log_leave_one_out(total_words, train_words)
        - col("openings") * log_leave_one_out(total_docs, train_docs)
    )
    perplexity = F.pow(10.0, -try_divide(score, col("n_words")))
    return doc_stats.select(
        "doc_id",
        "n_words",
        score.alias("log10_score"),
        perplexity.alias("perplexity"),
        "matches",
    )
