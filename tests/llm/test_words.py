"""Tests for word tokenization and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termsieve.llm.batches import iter_chunks
from termsieve.llm.words import split_words

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00\x1cé🎲", max_size=60), max_size=8)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().split() for text in texts]
    words = split_words(pa.array(["cut off", *texts], pa.string()).slice(1))
    tokens = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert [tokens[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == expected
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_iter_chunks_preserves_rows_and_bounds_chunk_size():
    texts = ["x" * size for size in (0, 5000, 10, 10, 900, 900, 900)] + [None]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks([batch], size=999)]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) < 999 for chunk in chunks)
