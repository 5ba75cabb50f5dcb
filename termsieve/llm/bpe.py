"""Byte-level BPE encoding and decoding with a file of merge ranks.

A regex splits each text into pre-tokens. Within a pre-token, the adjacent pair with the lowest
rank is merged, leftmost first on ties, until no pair has a rank. Symbols are stored in a linked
list and candidate merges in a bucket queue keyed by rank, so the number of steps is roughly
linear in the length of the pre-token rather than quadratic.
"""

import base64
import re
import struct
from collections.abc import Callable, Iterator
from contextlib import closing
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from termsieve.llm.batches import (
    arrow_schema,
    to_list_array,
    sizes_to_offsets,
    select_id_and_text,
    iter_chunks,
)
from termsieve.sources.files import hadoop_path

# GPT-2 pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16, the version tiktoken's character classes use.
NEWER_CHARACTERS = """0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2
    A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9
    11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
MAX_RANKS_BYTES = 32 << 20
LEAF_BITS = 256
MAX_CACHED_PIECES = 1 << 18
MAX_CACHED_PIECE_LENGTH = 32
CACHE_RESET_MISSES = 8 * MAX_CACHED_PIECES


class RankQueue:
    """Bucket queue of positions, with one bucket per merge rank and a two-level bitmap index.

    Leaf bits mark non-empty buckets, and root bits mark non-empty leaves. Lower ranks map to
    higher bits, so ``bit_length`` finds the lowest queued rank. :func:`merge_piece` maintains the
    root bitmap and accesses the fields directly to avoid a method call per step.
    """

    __slots__ = ("buckets", "leaves")

    def __init__(self, n_ranks: int):
        self.leaves = [0] * (n_ranks // LEAF_BITS + 1)
        bits = [1 << shift for shift in reversed(range(LEAF_BITS))]
        root_bits = [1 << shift for shift in reversed(range(len(self.leaves)))]
        self.buckets = [
            ([], leaf, bit, root_bit)
            for leaf, root_bit in enumerate(root_bits)
            for bit in bits
        ]


def merge_piece(piece: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """Encode one pre-token as BPE token ids. ``queue`` must be empty and is left empty.

    Each symbol is identified by its start offset. ``pair_ranks`` holds the rank of its merge with
    the next symbol; queue entries that no longer match that rank are stale and are skipped.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    buckets = queue.buckets
    leaves = queue.leaves
    n_leaves = len(queue.leaves)
    root = 0
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    pair_ranks = [None] * size
    changed = range(size - 1)
    while True:
        for start in changed:
            rank = pair_ranks[start] = get_rank(
                piece[start : next_pos[next_pos[start]]]
            )
            if rank is not None:
                positions, leaf, bit, root_bit = buckets[rank]
                heappush(positions, start)
                if leaf_mask := leaves[leaf]:
                    leaves[leaf] = leaf_mask | bit
                else:
                    leaves[leaf], root = bit, root | root_bit
        while root:
            leaf = n_leaves - root.bit_length()
            leaf_mask = leaves[leaf]
            rank = (leaf + 1) * LEAF_BITS - leaf_mask.bit_length()
            positions, _, bit, root_bit = buckets[rank]
            start = heappop(positions)
            if not positions:
                if leaf_mask == bit:
                    leaves[leaf], root = 0, root ^ root_bit
                else:
                    leaves[leaf] = leaf_mask ^ bit
            if pair_ranks[start] == rank:
                break
        else:
            break
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        pair_ranks[start] = pair_ranks[right_start] = None
        if end < size:
            changed = (prev_pos[start], start) if start else (start,)
        else:
            changed = (prev_pos[start],) if start else ()
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a merge ranks file with one base64 token and its rank (also its token id) per line."""
    fs, file_path = hadoop_path(spark, path)
    if fs.getFileStatus(file_path).getLen() > MAX_RANKS_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary that every worker must hold"
        )
    with closing(fs.open(file_path)) as file:
        fields = bytes(file.readAllBytes()).split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not give every single byte a rank")
    return ranks


class _TokenIdCache(dict):
    """Bounded cache from pre-token to packed token ids, computed on a miss.

    Entries are admitted until the cache is full, since common pre-tokens tend to appear first.
    The cache is cleared periodically so that it adapts to changes in the corpus.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.misses = 0

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks, self.queue)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        self.misses += 1
        if self.misses % CACHE_RESET_MISSES == 0:
            self.clear()
        if len(self) < MAX_CACHED_PIECES and len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def _basic_plane_pattern(newer_chars_re: re.Pattern) -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` for BMP text (below U+10000), where ``re`` uses class bitmaps."""
    bmp_chars = newer_chars_re.sub("\uffff", "".join(map(chr, range(0x10000))))
    letter, number, space = (
        "".join(
            rf"\u{run.start():04x}-\u{run.end() - 1:04x}"
            for run in regex.finditer(pattern, bmp_chars)
        )
        for pattern in (r"\p{L}+", r"\p{N}+", r"\s+")
    )
    return re.compile(
        f" [{letter}]+|[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+"
        f"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def text_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that treats ``NEWER_CHARACTERS`` as unassigned code points."""
    pre_token_re = regex.compile(pattern)
    ranges = re.sub(r"(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CHARACTERS)
    # Prefilter on a single range, which rejects most characters much faster than the full list.
    newer_chars_re = re.compile(f"[{ranges[0]}-{ranges[-1]}](?<=[{ranges}])")

    def split(text: str) -> list[str]:
        if text.isascii() or not newer_chars_re.search(text):
            return pre_token_re.findall(text, concurrent=False)
        masked = newer_chars_re.sub("\uffff", text)
        return [
            text[match.start() : match.end()] for match in pre_token_re.finditer(masked)
        ]

    if pattern != SPLIT_PATTERN:
        return split
    split_bmp = _basic_plane_pattern(newer_chars_re).findall
    find_non_bmp = re.compile("[^\0-\uffff]").search
    return lambda text: (
        split_bmp(text) if text.isascii() or not find_non_bmp(text) else split(text)
    )


def make_text_encoder(ranks: dict[bytes, int], pattern: str) -> Callable[[str], bytes]:
    """Build a function that encodes text as packed token ids."""
    encode_piece = _TokenIdCache(ranks).__getitem__
    split = text_splitter(pattern)
    return lambda text: b"".join(map(encode_piece, split(text)))


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.BinaryArray]:
    """Build a function that decodes token ids, either packed or as lists, to bytes."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )

    def decode(ids: pa.Array) -> pa.BinaryArray:
        id_lists = ids
        if ids.type == pa.binary():
            ids = pc.if_else(
                pc.equal(pc.bit_wise_and(pc.binary_length(ids), 3), 0), ids, None
            )
            id_lists = _unpack_token_ids(ids.fill_null(b"").to_pylist())
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(tokens)), len(tokens) - 1, flat_ids
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(to_list_array(offsets, tokens.take(flat_ids)), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    return decode


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = sizes_to_offsets([len(ids) // 4 for ids in packed])
    return to_list_array(offsets, np.frombuffer(b"".join(packed), "<i4"))


def encode_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row as ``(doc_id, n_tokens, token_ids)``, without special tokens.

    ``token_ids`` is an array or, if ``packed``, a binary column of little-endian 32-bit integers,
    the format training data loaders read. ``round_trip`` decodes the ids in the same task and adds
    the bytes as a ``decoded`` column. Null or empty text produces no tokens. Rows are encoded
    independently, so null ids and duplicate rows pass through, and empty input produces no rows.
    """
    schema_ddl = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    schema_ddl += ", decoded binary" * round_trip
    schema = arrow_schema(schema_ddl)
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the codec's pre-token cache is reused too.
        if "codec" not in (state := broadcast_state.value):
            state["codec"] = make_text_encoder(state["ranks"], pattern), _make_decoder(
                state["ranks"]
            )
        encode, decode = state["codec"]
        for chunk in iter_chunks(batches):
            encoded = [encode(text or "") for text in chunk["text"].to_pylist()]
            id_lists = _unpack_token_ids(encoded)
            result = [
                chunk["doc_id"],
                id_lists.value_lengths(),
                encoded if packed else id_lists,
            ]
            yield pa.record_batch(
                [*result, decode(id_lists)] if round_trip else result, schema=schema
            )

    return select_id_and_text(docs).mapInArrow(encode_batches, schema_ddl)


def decode_documents(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode packed or array ``token_ids`` to bytes, returning ``(doc_id, decoded)``.

    ``decoded`` is null if ``token_ids`` is null or any id is null, truncated or out of vocabulary.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _make_decoder(broadcast_ranks.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": decode(batch[1])}
            )

    token_ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "token_ids")
    return token_ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")
