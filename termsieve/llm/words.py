"""Vectorized tokenization and 64-bit hashing of words and word n-grams.

Words are delimited by ASCII whitespace. Hashes depend only on the input bytes, so they are
deterministic across tasks and retries.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.batches import (
    sizes_to_offsets,
    offsets_to_group_ids,
    places,
    run_starts,
)

# Terminates a text's last word and line, and keeps an 8-byte read from any word in bounds.
_TEXT_PADDING = "\n" * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_sequences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash for each non-empty group of ``hashes``."""
    positional_hashes = mix(hashes + (places(bounds) + 1).view(np.uint64) * MULTIPLIER)
    return np.add.reduceat(positional_hashes, bounds[:-1])


class Words(NamedTuple):
    """A tokenized batch of texts, where word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``t`` starts at byte ``offsets[t]`` and contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_end(self, text_index: int) -> int:
        """Return the end byte offset of a text, excluding padding."""
        return self.offsets[text_index + 1] - len(_TEXT_PADDING)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word in 8-byte blocks."""
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        tail_bounds = sizes_to_offsets((sizes[long_words] - 1) // 8)
        word_ids = long_words[offsets_to_group_ids(tail_bounds)]
        pos = self.starts[word_ids] + 8 * (places(tail_bounds) + 1)
        tail_hashes = mix(
            blocks[pos] & _LOW_BYTE_MASKS[np.minimum(self.ends[word_ids] - pos, 8)]
        )
        hashes[long_words] += hash_sequences(tail_hashes, tail_bounds)
        return mix(hashes + sizes.view(np.uint64))


def split_words(texts: pa.StringArray) -> Words:
    """Split each text into words, treating nulls as empty."""
    padded = pc.binary_join_element_wise(texts.fill_null(""), "", _TEXT_PADDING)
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hash_trailing_ngrams(
    hashes: np.ndarray, positions: np.ndarray, n: int
) -> np.ndarray:
    """Hash the n-gram ending at each word.

    ``positions`` gives each word's index within its text. Positions before the start of a text
    are all treated as the same padding symbol.
    """
    ngram_hashes = hashes + n
    for lag in range(1, min(n, len(hashes))):
        lagged_hashes = hashes[:-lag] * pow(MULTIPLIER, lag, 1 << 64)
        lagged_hashes *= positions[lag:] >= lag
        ngram_hashes[lag:] += lagged_hashes
    return mix(ngram_hashes)


def argsort_within_groups(
    keys: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that sort ``keys`` within each group, and the bounds of equal-key runs."""
    order = np.empty(len(keys), np.int64)
    for start, end in pairwise(bounds.tolist()):
        order[start:end] = keys[start:end].argsort() + start
    return order, np.append(
        run_starts(keys[order], offsets_to_group_ids(bounds)), len(keys)
    )


def is_first_in_group(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each key within its group."""
    order, run_bounds = argsort_within_groups(keys, bounds)
    is_first = np.zeros(len(keys), bool)
    is_first[np.minimum.reduceat(order, run_bounds[:-1])] = True
    return is_first
