"""Join each document's n-grams to their corpus-wide counts.

Equivalent to ``explode``, ``groupBy(ngram).count()`` and a join back, but with packed rows. A
corpus has about as many distinct n-grams as words, so shuffling one row per n-gram would take many
times the size of the text. Instead, documents are grouped into blocks. Each block pre-aggregates
its n-grams and emits one row of sorted, compressed hashes per hash range of the count table. The
task for each range aggregates those rows and joins the totals back to them.

An n-gram costs at most one entry per block, regardless of its frequency. With more than
``FAN_OUT`` blocks, counts are combined by multi-level tree aggregation, so a task receives at most
``FAN_OUT`` rows, whose combined size is about that of one block's n-grams.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from termsieve.llm.batches import ROW_BYTES, arrow_schema, sizes_to_offsets, run_starts
from termsieve.sources.scratch import materialize

BLOCK_BYTES = 8 << 20
FAN_OUT = 512

_PARTIAL = "target int, sender int, hashes binary, counts binary"
_TOTAL = "receiver int, part bigint, totals binary"


class Ngrams(NamedTuple):
    """A block's n-grams, as hash arrays in which text ``t`` spans ``bounds[t]:bounds[t + 1]``.

    Only positions set in the ``counted`` mask contribute to the counts, but all can be looked up.
    """

    hashes: list[np.ndarray]
    bounds: np.ndarray
    counted: np.ndarray


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, since small values leave the high planes all zero."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    frames = (pa.compress(plane, "zstd", asbytes=True) for plane in planes)
    return b"".join([len(values).to_bytes(4, "little"), *frames])


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    size = int.from_bytes(buffer[:4].to_pybytes(), "little")
    planes = np.frombuffer(
        pa.decompress(buffer[4:], 8 * size, "zstd"), np.uint8
    ).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _compress(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd", 3)
    raw = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [codec.compress(text or b"", asbytes=True) for text in raw], pa.binary()
    )


def _decompress_texts(block: pa.Table) -> pa.Table:
    codec = pa.Codec("zstd")
    compressed = zip(block["zipped"].to_pylist(), block["size"].to_pylist())
    texts = pa.array(
        [codec.decompress(*entry, asbytes=True) for entry in compressed], pa.binary()
    )
    return block.append_column("text", texts.view(pa.string()))


def _unique_counts(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values across ``arrays`` and their counts."""
    values = np.concatenate(arrays)
    values.sort()
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def _count_block_ngrams(ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = _unique_counts(ngrams.hashes)
    excluded_hashes, excluded_counts = _unique_counts(
        [array[~ngrams.counted] for array in ngrams.hashes]
    )
    counts[np.searchsorted(hashes, excluded_hashes)] -= excluded_counts
    return hashes, counts


def _lookup_counts(
    hashes: np.ndarray, totals: np.ndarray, query_hashes: np.ndarray
) -> np.ndarray:
    order = query_hashes.argsort()
    counts = np.empty(len(query_hashes), np.int64)
    counts[order] = totals[np.searchsorted(hashes, query_hashes[order])]
    return counts


def _partition_by_hash_range(
    node: int, hashes: np.ndarray, counts: np.ndarray, level: int, radix: int
) -> pa.Table:
    """Partition hash-sorted counts by the base-``radix`` hash digit at ``level``.

    Each partition's target is ``node`` with its digit at ``level`` replaced by that hash digit.
    """
    digits = ((hashes >> 32) * radix ** (level + 1) >> 32) % radix
    offsets = np.searchsorted(digits, np.arange(radix + 1, dtype=np.uint64))
    stride = radix**level
    rows = [
        {
            "target": node + (digit - node // stride % radix) * stride,
            "sender": node,
            "hashes": _pack(np.diff(hashes[start:end], prepend=np.uint64(0))),
            "counts": _pack(counts[start:end]),
        }
        for digit, (start, end) in enumerate(pairwise(offsets))
        if start < end
    ]
    column_types = {
        "target": "int32",
        "sender": "int32",
        "hashes": "binary",
        "counts": "binary",
    }
    return pa.Table.from_pylist(rows, pa.schema(column_types))


class _CountTable:
    """N-gram counts for one hash range, aggregated from its partial counts."""

    def __init__(self, partial_counts: pa.Table):
        self.node = partial_counts["target"][0].as_py()
        self.senders = partial_counts["sender"]
        sender_hashes = [
            _unpack(deltas).cumsum() for deltas in partial_counts["hashes"]
        ]
        self.bounds = sizes_to_offsets([len(array) for array in sender_hashes])
        sender_hashes = np.concatenate(sender_hashes)
        self.hashes, self.entry = np.unique(sender_hashes, return_inverse=True)
        self.counts = np.zeros(len(self.hashes), np.uint64)
        for (start, end), counts in zip(
            pairwise(self.bounds), partial_counts["counts"]
        ):
            self.counts[self.entry[start:end]] += _unpack(counts)

    def join(self, totals: np.ndarray) -> pa.Table:
        """Return one row per sender with the totals for its n-grams, in their original order."""
        packed_totals = [
            _pack(totals[self.entry[start:end]]) for start, end in pairwise(self.bounds)
        ]
        node_ids = np.full(len(packed_totals), self.node)
        return pa.table(
            {"receiver": self.senders, "part": node_ids, "totals": packed_totals}
        )


def _concat_in_hash_order(totals: pa.Table) -> np.ndarray:
    parts = map(_unpack, totals.sort_by("part")["totals"])
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _group_by_node_balanced(df: DataFrame, node: str, n_nodes: int) -> GroupedData:
    """Group by node id, spreading groups evenly across tasks to avoid hash partitioning skew."""
    max_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), FAN_OUT
    )
    return df.repartitionById(min(n_nodes, max_partitions), node).groupBy(node)


def _aggregate_partial_counts(
    partial_df: DataFrame, level: int, depth: int, radix: int
) -> DataFrame:
    """Compute the corpus totals for each row of partial counts, keyed by that row's sender."""

    def aggregate_and_join(partial_counts: pa.Table) -> pa.Table:
        table = _CountTable(partial_counts)
        return table.join(table.counts)

    def aggregate(partial_counts: pa.Table) -> pa.Table:
        table = _CountTable(partial_counts)
        return _partition_by_hash_range(
            table.node, table.hashes, table.counts, level, radix
        )

    def join_totals(partial_counts: pa.Table, totals: pa.Table) -> pa.Table:
        return _CountTable(partial_counts).join(_concat_in_hash_order(totals))

    ranges = _group_by_node_balanced(partial_df, "target", radix**depth)
    if level == depth:
        return ranges.applyInArrow(aggregate_and_join, _TOTAL)
    totals_df = _aggregate_partial_counts(
        ranges.applyInArrow(aggregate, _PARTIAL), level + 1, depth, radix
    )
    return ranges.cogroup(
        _group_by_node_balanced(totals_df, "receiver", radix**depth)
    ).applyInArrow(join_totals, _TOTAL)


def _with_partition_hash(docs: DataFrame, flood_bytes: int) -> tuple[DataFrame, int]:
    """Return ``docs`` with a stable partition hash column, ``draw``, and the total size in bytes.

    The hash covers id and text. An id is skewed if its duplicate rows exceed ``flood_bytes``.
    Those rows may all be identical, so they are hashed on a generated row id instead and
    materialized to keep the hash the same on every read.
    """
    size = col("size") + ROW_BYTES
    id_stats_df = docs.groupBy("doc_id").agg(
        F.sum(size).alias("bytes"),
        (F.sum(size) - F.max(size) > flood_bytes).alias("floods"),
    )
    total_bytes, has_skew = id_stats_df.selectExpr(
        "nvl(sum(bytes), 0)", "any(floods)"
    ).first()
    hashed_df = docs.withColumn("draw", xxhash64("doc_id", "text"))
    if not has_skew:
        return hashed_df, total_bytes
    skewed_ids_df = materialize(
        id_stats_df.filter("floods").selectExpr("doc_id AS flood")
    )
    join_condition = expr("doc_id <=> flood")
    salt = xxhash64(monotonically_increasing_id())
    salted_df = materialize(
        docs.join(skewed_ids_df, join_condition, "semi").withColumn("draw", salt)
    )
    return (
        hashed_df.join(skewed_ids_df, join_condition, "anti").union(salted_df),
        total_bytes,
    )


def join_corpus_counts(
    docs: DataFrame,
    extract_ngrams: Callable[[pa.Table], Ngrams],
    summarize: Callable[[pa.Table, Ngrams, list[np.ndarray]], list],
    columns: str,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply ``summarize`` to each block, its n-grams and their counts to produce ``columns``.

    Block assignment is independent of row order, so a retried task extracts the same n-grams.
    Texts are compressed and shuffled once. Heavily duplicated texts are spread across blocks, even
    if they share an id.
    """
    docs = docs.withColumn("size", expr("nvl(octet_length(text), 0)"))
    docs, total_bytes = _with_partition_hash(docs, flood_bytes=block_bytes // 8)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
    depth = max(math.ceil(math.log(n_blocks, fan_out)), 1)
    radix = next(base for base in range(1, fan_out + 2) if base**depth >= n_blocks)
    schema = arrow_schema(columns)

    def count_ngrams(block: pa.Table) -> pa.Table:
        counts = _count_block_ngrams(extract_ngrams(_decompress_texts(block)))
        return _partition_by_hash_range(block["block"][0].as_py(), *counts, 0, radix)

    def join_and_summarize(block: pa.Table, totals: pa.Table) -> pa.Table:
        ngrams = extract_ngrams(_decompress_texts(block))
        hashes, totals = _unique_counts(ngrams.hashes)[0], _concat_in_hash_order(totals)
        counts = [_lookup_counts(hashes, totals, array) for array in ngrams.hashes]
        del hashes, totals
        return pa.table(summarize(block, ngrams, counts), schema=schema)

    blocks = docs.withColumn("block", expr(f"int(pmod(draw, {n_blocks}))")).drop("draw")
    blocks = blocks.withColumn("zipped", arrow_udf(_compress, "binary")("text")).drop(
        "text"
    )
    blocks = _group_by_node_balanced(blocks, "block", radix**depth)
    totals = _aggregate_partial_counts(
        blocks.applyInArrow(count_ngrams, _PARTIAL), 1, depth, radix
    )
    totals = _group_by_node_balanced(totals, "receiver", radix**depth)
    return blocks.cogroup(totals).applyInArrow(join_and_summarize, columns)
