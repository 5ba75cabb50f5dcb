"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple token orderings.

Two sets with enough overlap share a token in their short prefixes under any token ordering, so a
candidate pair is verified only if it shares a prefix token under each of several orderings (Rong
et al., "Efficient and scalable processing of string similarity join", 2013). Every ordering puts
rare shingles first, which keeps boilerplate out of the prefixes. The orderings differ in their
frequency bin boundaries and in how they permute the tokens within a bin.

A document's set contains its distinct word ``n``-grams after ASCII lowercasing. A text with fewer
than ``n`` words yields a single shingle of all its words. A text that is null or has no words
yields an empty set and matches nothing. Rows with a null id also match nothing. Duplicate rows are
all returned; different texts must have different ids. Shingles are compared by 64-bit hashes, and
whole sets by 128-bit fingerprints.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from termsieve.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    select_id_and_text,
    offsets_to_group_ids,
    places,
    iter_chunks,
)
from termsieve.llm.corpus_counts import Ngrams, join_corpus_counts
from termsieve.llm.words import (
    argsort_within_groups,
    mix,
    hash_trailing_ngrams,
    split_words,
)
from termsieve.operators.components import connected_components
from termsieve.operators.joins import join_skewed
from termsieve.sources.scratch import materialize, release

SLICE_ROWS = 256

_SETS = """doc_id bigint, n_shingles bigint, high bigint, low bigint, commonness double,
    shared array<bigint>, prefixes array<struct<ordering: int, at: int, rest: int, docs: bigint>>"""
_BUCKET = ["ordering", "token"]
_SLICE = [*_BUCKET, "slice"]


def shingle_sets(block: pa.Table, n: int) -> Ngrams:
    """Return the sorted, distinct shingle hashes of each text."""
    sets, sizes = [], []
    for chunk in iter_chunks(block.to_batches()):
        words = split_words(pc.ascii_lower(chunk["text"]))
        text_idx = offsets_to_group_ids(words.bounds)
        positions = places(words.bounds)
        is_complete = positions >= np.minimum(np.diff(words.bounds), n)[text_idx] - 1
        shingles = hash_trailing_ngrams(words.hashes(), positions, n)[is_complete]
        text_idx = text_idx[is_complete]
        order, run_offsets = argsort_within_groups(
            shingles, sizes_to_offsets(np.bincount(text_idx, minlength=len(chunk)))
        )
        sets.append(shingles[order[run_offsets[:-1]]])
        sizes.append(np.bincount(text_idx[run_offsets[:-1]], minlength=len(chunk)))
    hashes = np.concatenate(sets)
    return Ngrams(
        [hashes], sizes_to_offsets(np.concatenate(sizes)), np.ones(len(hashes), bool)
    )


def _extract_prefixes(
    shared: np.ndarray, doc_freq: np.ndarray, min_overlap: int, orders: int
) -> np.ndarray:
    """Return (ordering, token index, suffix length, document frequency) for each prefix token."""
    suffix_lengths = np.arange(len(shared), min_overlap - 1, -1)
    columns = []
    for ordering in range(orders):
        frequency_bin = (np.log2(doc_freq) + ordering / orders).astype(np.int8)
        token_idx = np.lexsort((mix(shared + ordering), frequency_bin))[
            : len(suffix_lengths)
        ]
        columns.append(
            [
                np.full(len(suffix_lengths), ordering),
                token_idx,
                suffix_lengths,
                doc_freq[token_idx],
            ]
        )
    return np.hstack(columns)


def _build_set_columns(
    ids: pa.ChunkedArray,
    sets: Ngrams,
    doc_freq: np.ndarray,
    threshold: Fraction,
    orders: int,
) -> list:
    """Build the ``_SETS`` columns from shingle sets and their document frequencies.

    Shingles unique to one document sort first in every ordering and cannot match, so they are
    omitted. All shingles are omitted for sets with too few shared shingles, and for all but the
    lowest-id duplicate of a set within a block.
    """
    (hashes,), offsets, sizes = sets.hashes, sets.bounds, np.diff(sets.bounds)

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])

    high = sum_per_set(hashes).view(np.int64)
    low = sum_per_set(mix(hashes)).view(np.int64)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    candidates = np.flatnonzero(
        (sum_per_set(doc_freq > 1) >= min_overlap) & ids.is_valid().to_numpy()
    )
    by_id_desc = candidates[ids.take(candidates).to_numpy().argsort()[::-1]]
    mean_log_freq = np.zeros(len(ids))
    shared = [hashes[:0]] * len(ids)
    prefixes = [np.zeros((4, 0), np.int64)] * len(ids)
    for row in {(high[row], low[row]): row for row in by_id_desc}.values():
        shared_idx = offsets[row] + np.flatnonzero(
            doc_freq[offsets[row] : offsets[row + 1]] > 1
        )
        shared[row], mean_log_freq[row] = (
            hashes[shared_idx],
            np.log(doc_freq[shared_idx]).sum() / sizes[row],
        )
        prefixes[row] = _extract_prefixes(
            hashes[shared_idx], doc_freq[shared_idx], min_overlap[row], orders
        )
    *int32_fields, frequency = np.hstack(prefixes)
    entries = pa.StructArray.from_arrays(
        [*np.int32(int32_fields), frequency], ["ordering", "at", "rest", "docs"]
    )
    tokens = to_list_array(
        sizes_to_offsets([len(s) for s in shared]),
        np.concatenate(shared).view(np.int64),
    )
    entries = to_list_array(
        sizes_to_offsets([prefix.shape[1] for prefix in prefixes]), entries
    )
    return [ids, sizes, high, low, mean_log_freq, tokens, entries]


def _assign_slice(size: str) -> Column:
    """Salt a posting by hashing it to a slice of its bucket, which has up to ``size`` postings."""
    return pmod(xxhash64("doc_id"), ceil(col(size) / SLICE_ROWS)).alias("slice")


def _explode_slices(size: str) -> Column:
    """Generate one row per slice of a bucket with up to ``size`` postings."""
    return explode(sequence(lit(0), ceil(col(size) / SLICE_ROWS) - 1)).alias("slice")


class _PrefixIndex:
    """An inverted index of a corpus's distinct shingle sets, bucketed by prefix token."""

    def __init__(self, docs: DataFrame, threshold: float, n: int, orders: int):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and not above 1")
        self.threshold = exact_threshold = Fraction(threshold).limit_denominator(10_000)
        self.orders = orders
        self.sets = materialize(
            join_corpus_counts(
                select_id_and_text(docs),
                lambda block: shingle_sets(block, n),
                lambda block, sets, doc_freqs: _build_set_columns(
                    block["doc_id"], sets, *doc_freqs, exact_threshold, orders
                ),
                _SETS,
            ).withColumn("row", monotonically_increasing_id())
        )
        is_valid = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        valid_sets = self.sets.filter(is_valid)
        duplicate_groups = valid_sets.groupBy("high", "low").agg(
            F.min("doc_id").alias("original"),
            count("*").alias("n_copies"),
            expr("min_by(row, doc_id) FILTER (WHERE commonness > 0) AS described_in"),
        )
        unmatchable = self.sets.filter(~is_valid).select(
            "doc_id", "n_shingles", "doc_id"
        )
        duplicate_groups = materialize(duplicate_groups)
        members = join_skewed(
            valid_sets, duplicate_groups, ["high", "low"], "n_copies", "row"
        )
        self.members = materialize(
            members.select("doc_id", "n_shingles", "original").union(unmatchable)
        )
        representatives = duplicate_groups.selectExpr("described_in AS row", "n_copies")
        self.distinct = materialize(
            valid_sets.filter("commonness > 0").join(representatives, "row")
        )
        release(self.sets, duplicate_groups)
        self.postings = materialize(self._shared_postings())

    def _shared_postings(self) -> DataFrame:
        """Return a posting for each prefix token on which a set could match another set.

        If a token is the first that two sets share, only the ``rest`` tokens from there on can
        overlap. This gives an upper bound, ``reach``, on the size of the other set. A bucket's
        size is at most its token's document frequency, ``docs``, which sets its number of slices.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        entries = self.distinct.select("*", inline("prefixes")).filter(
            "docs > n_copies"
        )
        postings = entries.selectExpr(
            "ordering",
            "shared[at] AS token",
            "doc_id",
            "n_shingles",
            "commonness",
            "docs",
            f"rest * {numerator + denominator}L DIV {numerator} - n_shingles AS reach",
        )
        buckets = postings.groupBy(*_BUCKET).agg(
            count("*").alias("members"),
            F.max("docs").alias("docs"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest"),
            F.max(struct("commonness", "doc_id"))["doc_id"].alias("centre"),
        )
        buckets = buckets.filter("members > 1").select("*", _explode_slices("docs"))
        return (
            postings.select("*", _assign_slice("docs"))
            .join(buckets, _SLICE)
            .filter("reach >= smallest AND n_shingles <= widest")
            .select(*_BUCKET, "doc_id", "n_shingles", "reach", "members", "centre")
        )

    def _verify(self, prefix_matches: DataFrame) -> DataFrame:
        """Apply the Jaccard threshold to ``(ordering, a, b)`` pairs found under every ordering."""
        numerator, denominator = self.threshold.as_integer_ratio()
        pair_key = [least("a", "b").alias("doc_a"), greatest("a", "b").alias("doc_b")]
        pairs = prefix_matches.groupBy(*pair_key).agg(
            expr("bit_or(shiftleft(1L, ordering)) AS orders")
        )
        candidates = pairs.filter(f"doc_a != doc_b AND orders = {2**self.orders - 1}")
        for side in "ab":
            sets = self.distinct.select("doc_id", "n_shingles", "shared")
            candidates = candidates.join(
                sets.toDF(f"doc_{side}", f"n_{side}", side), f"doc_{side}"
            )
        return (
            candidates.withColumn(
                "n_common", F.size(array_intersect("a", "b")).cast("bigint")
            )
            .filter(
                f"n_common * {numerator + denominator} >= {numerator} * (n_a + n_b)"
            )
            .selectExpr(
                "doc_a", "doc_b", "n_common / (n_a + n_b - n_common) AS jaccard"
            )
        )

    def links_to_centres(self) -> DataFrame:
        """Find similar pairs between each set and the most typical set in each of its buckets."""
        return self._verify(
            self.postings.selectExpr("ordering", "doc_id AS a", "centre AS b")
        )

    def links_between(self, components: DataFrame) -> DataFrame:
        """Find all similar pairs not already connected in ``components (node, root)``.

        Members of a bucket's largest component are only probed by the other components, so they
        are never paired with each other. Large buckets are sliced to spread them across tasks.
        """
        postings = self.postings.join(
            components.toDF("doc_id", "root"), "doc_id", "left"
        )
        postings = postings.withColumn("root", coalesce("root", "doc_id"))
        multi_component_buckets = (
            postings.groupBy(*_BUCKET, "members", "root")
            .count()
            .groupBy(*_BUCKET, "members")
            .agg(
                count("*").alias("n_groups"), expr("max((count, root)).root AS largest")
            )
            .filter("n_groups > 1")
            .select(*_BUCKET, "largest", _explode_slices("members"))
        )
        targets = postings.select("*", _assign_slice("members")).join(
            multi_component_buckets, _SLICE
        )
        probes = (
            targets.filter("root != largest")
            .drop("slice")
            .select("*", _explode_slices("members"))
        )
        return self._verify(
            probes.alias("x")
            .join(targets.alias("y"), _SLICE)
            .filter("y.root = y.largest OR x.root < y.root")
            .filter("x.n_shingles <= y.reach AND y.n_shingles <= x.reach")
            .selectExpr("ordering", "x.doc_id AS a", "y.doc_id AS b")
        )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, n: int = 5, orders: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The pairs ``(doc_a, doc_b, jaccard)`` include those exactly at the threshold. Each set is
    identified by its smallest id, ``original`` in the mapping ``(doc_id, n_shingles, original)``.
    The number of pairs is quadratic in cluster size; :func:`cluster_near_duplicates` avoids this.
    """
    index = _PrefixIndex(docs, threshold, n, orders)
    empty_components = docs.sparkSession.createDataFrame([], "node bigint, root bigint")
    pairs = materialize(index.links_between(empty_components))
    release(index.distinct, index.postings)
    return pairs, index.members


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, n: int = 5, orders: int = 3
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labelling clusters by smallest id.

    The result equals the connected components of all similar pairs, but the cost of a group of
    near duplicates is linear in its size: sets are first compared with their bucket centres, and
    then only pairs in different components are checked. See the module docstring for edge cases.
    Empty input returns no rows.
    """
    index = _PrefixIndex(docs, threshold, n, orders)
    components = connected_components(index.links_to_centres().drop("jaccard"))
    components = connected_components(
        components.union(index.links_between(components).drop("jaccard"))
    )
    release(index.distinct, index.postings)
    return index.members.join(
        components.toDF("original", "root"), "original", "left"
    ).select("doc_id", "n_shingles", coalesce("root", "original").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, preserving all columns."""
    duplicates = (
        cluster_near_duplicates(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")
