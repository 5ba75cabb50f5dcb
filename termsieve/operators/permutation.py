"""Estimate the null distribution of scores by permuting the document labels.

Documents are randomly ordered once. Each permutation maps position ``p`` to
``(p * stride + offset) mod n``, and categories are assigned contiguous position ranges in ascending
order of size. Each permutation is therefore a uniformly random relabelling that preserves category
sizes. A task can derive any document's label from its position and the number of categories of each
size; ``n`` documents allow fewer than ``sqrt(2 n)`` distinct sizes, regardless of the number of
categories. Spark shuffles the postings only once for all permutations.
"""

import math
import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from termsieve.functions.text import distinct_terms
from termsieve.operators.counting import Counts, count_by_term
from termsieve.operators.documents import explode_terms, remove_stopwords
from termsieve.operators.ranking import number_rows
from termsieve.operators.scoring import chi_square, filter_degenerate
from termsieve.sources.scratch import materialize

POSTINGS_CHUNK_SIZE = 50_000

_CELLS_SCHEMA = "shuffle bigint, category_no bigint, term string, f_t bigint, a bigint"


def sample_permutations(
    n: int, n_permutations: int, seed: int
) -> list[tuple[int, int]]:
    """Sample ``(stride, offset)`` permutations of ``n`` positions that cannot overflow 64 bits."""
    rng = random.Random(seed)
    permutations = []
    while len(permutations) < n_permutations:
        stride = rng.randint(1, min(n, 2**62 // n))
        if math.gcd(stride, n) == 1:
            permutations.append((stride, rng.randrange(n)))
    return permutations


def random_positions(documents: DataFrame, seed: int) -> DataFrame:
    """Return ``(row_key, position)``, with zero-based positions in a reproducible random order."""
    sort_key = xxhash64("row_key", lit(seed))
    return number_rows(documents.select("row_key"), [sort_key], "position", start=0)


class PositionCategoryIndex:
    """Map positions to categories, given ``repeats[i]`` consecutive categories of size ``sizes[i]``.

    A small lookup table maps buckets of positions to categories. Only buckets that cross a category
    boundary fall back to binary search.
    """

    def __init__(self, sizes: np.ndarray, repeats: np.ndarray):
        self.sizes = sizes
        self.starts = np.cumulative_sum(sizes * repeats, include_initial=True)
        self.first_labels = np.cumulative_sum(repeats, include_initial=True)
        self.n, self.n_labels = int(self.starts[-1]), int(self.first_labels[-1])
        self.shift = max(self.n.bit_length() - 14, 0)
        offsets = np.arange(0, self.n, 1 << self.shift)
        start_labels, end_labels = map(
            self._search, (offsets, np.append(offsets, self.n)[1:] - 1)
        )
        self.table = np.where(start_labels == end_labels, start_labels, -1)

    def _search(self, positions: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, positions, side="right") - 1
        return (
            self.first_labels[run] + (positions - self.starts[run]) // self.sizes[run]
        )

    def labels(self, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based category label for each position."""
        labels = self.table[positions >> self.shift]
        unresolved = np.flatnonzero(labels < 0)
        labels[unresolved] = self._search(positions[unresolved])
        return labels

    def size_of(self, labels: np.ndarray) -> np.ndarray:
        """Return the number of documents in each of the given categories."""
        return self.sizes[np.searchsorted(self.first_labels, labels, side="right") - 1]


def _count_cells(cells: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and their counts, using ``bincount`` if they are dense enough."""
    if n_cells > 16 * len(cells):
        return np.unique(cells, return_counts=True)
    counts = np.bincount(cells)
    nonzero_cells = np.flatnonzero(counts > 0)
    return nonzero_cells, counts[nonzero_cells]


def _count_permuted(
    batches: Iterator[pa.RecordBatch],
    owners: PositionCategoryIndex,
    moves: list[tuple[int, int]],
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's postings by category under every permutation in ``moves``.

    Among terms that fit in one chunk, only the top-scoring term per category and batch is emitted.
    Terms split across chunks yield partial counts for Spark to aggregate.
    """
    n, n_labels = owners.n, owners.n_labels
    for batch in batches:
        positions = batch["positions"].flatten().to_numpy()
        lengths = batch["positions"].value_lengths().to_numpy()
        f_t = batch["f_t"].to_numpy()
        cell_offsets = np.repeat(np.arange(len(batch)) * n_labels, lengths)
        is_complete = lengths == f_t
        term_rate = f_t / n
        scale = is_complete / (f_t * (n - f_t.astype(float)))
        for permutation_id, (stride, offset) in enumerate(moves):
            permuted = positions * stride + offset
            permuted_labels = owners.labels(permuted - permuted // n * n)
            cells, a = _count_cells(
                cell_offsets + permuted_labels, len(batch) * n_labels
            )
            chunk_idx = cells // n_labels
            labels = cells - chunk_idx * n_labels

            encoded = pa.array(labels).dictionary_encode()
            codes = encoded.indices.to_numpy()
            sizes = owners.size_of(encoded.dictionary.to_numpy())
            scores = (a - term_rate[chunk_idx] * sizes[codes]) ** 2 * scale[chunk_idx]
            max_scores = np.zeros(len(sizes))
            np.maximum.at(max_scores, codes, scores)
            top_idx = np.flatnonzero(
                is_complete[chunk_idx] & (scores == max_scores[codes])
            )
            top_idx = top_idx[np.unique(labels[top_idx], return_index=True)[1]]
            output_idx = np.concatenate(
                [top_idx, np.flatnonzero(~is_complete[chunk_idx])]
            )
            yield pa.record_batch(
                {
                    "shuffle": np.full(len(output_idx), permutation_id),
                    "category_no": labels[output_idx] + 1,
                    "term": batch["term"].take(chunk_idx[output_idx]),
                    "f_t": f_t[chunk_idx[output_idx]],
                    "a": a[output_idx],
                }
            )


def permutation_max_scores(
    documents: DataFrame,
    stopwords: DataFrame | None,
    counts: Counts,
    n_permutations: int,
    seed: int = 0,
    chunk_size: int = POSTINGS_CHUNK_SIZE,
) -> DataFrame:
    """Return the top score per category and permutation as ``(category, shuffle, max_chi2)``.

    ``counts`` are the materialized counts of ``documents``, which must have a unique ``row_key``.
    Postings of frequent terms are split into chunks of about ``chunk_size`` and spread across tasks.
    """
    categories = number_rows(counts.sizes, ["n_c", "category"], "category_no")
    by_size = categories.groupBy("n_c").count().toArrow().sort_by("n_c")
    index = PositionCategoryIndex(
        by_size["n_c"].to_numpy(), by_size["count"].to_numpy()
    )
    n = index.n

    frequent_terms = materialize(
        count_by_term(counts.pairs).filter(f"f_t > {chunk_size}")
    )
    tokenized = documents.select("row_key", distinct_terms().alias("terms"))
    with_positions = tokenized.join(random_positions(documents, seed), "row_key")
    chunks = (
        remove_stopwords(explode_terms(with_positions), stopwords)
        .join(frequent_terms, "term", "left")
        .groupBy("term", "f_t", expr(f"position % ceil(f_t / {chunk_size})"))
        .agg(expr("collect_list(position) AS positions"))
        .selectExpr("term", "positions", "coalesce(f_t, size(positions)) AS f_t")
        .filter(f"f_t < {n}")
    )
    permutations = sample_permutations(max(n, 1), n_permutations, seed)
    cells = (
        chunks.mapInArrow(
            partial(_count_permuted, owners=index, moves=permutations), _CELLS_SCHEMA
        )
        .groupBy("shuffle", "category_no", "term", "f_t")
        .agg(expr("sum(a) AS a"))
    )
    scores = chi_square(filter_degenerate(cells.join(categories, "category_no")))
    return scores.groupBy("category", "shuffle").agg(expr("max(chi2) AS max_chi2"))
