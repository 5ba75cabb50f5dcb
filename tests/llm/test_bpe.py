"""Test byte-level BPE against tiktoken, a naive merge implementation, and round-trip decoding."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from termsieve.llm import bpe
from termsieve.llm.queries import multilingual_ranks, token_digests
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, table

BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks(spark):
    return multilingual_ranks(spark)


@pytest.fixture(scope="module")
def encode(ranks):
    config = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **config).encode_ordinary


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6),
)
def test_queue_merge_matches_naive_lowest_rank_scan(tokens, text):
    """Ranks are in arbitrary order, so a merge can create a pair with a lower rank than its own."""
    ranks = BYTES | {token.encode(): 256 + 700 * i for i, token in enumerate(tokens)}
    parts = [letter.encode() for letter in text]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    queue = bpe.RankQueue(max(ranks.values()) + 1)
    assert bpe.merge_piece(text.encode(), ranks, queue) == [
        ranks[part] for part in parts
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, encode, packed):
    rng = random.Random(8)
    alphabet = [
        *"aeinst  \n\r\t'1²٣.é字́\x1c\x85\xa0　🎲",
        "'ll",
        "'S",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices("etaoin", k=200_000)),
        " " * 9000 + "end",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    encoded = bpe.encode_documents(documents(spark, rows), ranks, packed=packed)
    expected = [(doc_id, encode(text or "")) for doc_id, text in rows]
    serialize = (lambda ids: struct.pack(f"<{len(ids)}I", *ids)) if packed else list
    assert_rows(
        encoded, [(doc_id, len(ids), serialize(ids)) for doc_id, ids in expected]
    )
    decoded = bpe.decode_documents(encoded, ranks)
    assert_rows(decoded, [(doc_id, (text or "").encode()) for doc_id, text in rows])


def test_character_classes_match_tiktoken():
    """With these ranks, a character merges with the letter, digit or symbol of the same class."""
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = BYTES | {pair: rank for rank, pair in enumerate(pairs, start=256)}
    config = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    expected = tiktoken.Encoding("expected", **config).encode_ordinary
    encode = bpe.make_text_encoder(ranks, bpe.SPLIT_PATTERN)
    for start in [*range(0, 0xD800, 256), *range(0xE000, 0x40000, 256)]:
        text = "".join(
            f"a{c}\n1{c}\n!{c}\n" for c in map(chr, range(start, start + 256))
        )
        assert list(memoryview(encode(text)).cast("I")) == expected(
            text
        ), f"from U+{start:04X}"


def test_bmp_fast_path_matches_general_split_pattern():
    rng = random.Random(9)
    alphabet = [*"astdm  \n\t''1².é字\x1c\x85\xa0", "'ll", "'re", "'ve", "'S"]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(2000)]
    texts += [f"a{c}1{c}.{c} {c}  {c}" for c in map(chr, range(0x10000))]
    fast, general = map(
        bpe.text_splitter, [bpe.SPLIT_PATTERN, f"(?:{bpe.SPLIT_PATTERN})"]
    )
    assert [text for text in texts if fast(text) != general(text)] == []


def test_token_digests_on_sample_documents(spark, small_dir, encode):
    expected = []
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        ids = encode(row.text)
        contents = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_rows(token_digests(spark, small_dir), expected)


def test_unknown_ids_decode_to_null(spark):
    rows = enumerate([[104, 105], [], None, [104, None], [256], [-1], [10**9]])
    decoded = bpe.decode_documents(
        table(spark, rows, "doc_id int, token_ids array<int>"), BYTES
    )
    assert_rows(decoded, enumerate([b"hi", b"", None, None, None, None, None]))
    rows = enumerate([b"h\0\0", b"i\0\0\0", None])
    decoded = bpe.decode_documents(
        table(spark, rows, "doc_id int, token_ids binary"), BYTES
    )
    assert_rows(decoded, enumerate([None, b"i", None]))


def test_empty_input_returns_no_rows(spark):
    encoded = bpe.encode_documents(documents(spark, []), BYTES)
    assert bpe.decode_documents(encoded, BYTES).collect() == []


def test_vocabulary_must_cover_all_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        bpe.read_ranks(spark, f"{tmp_path}/ranks")
