"""Deduplicate passages by hashing sliding windows of sentences.

A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``, optionally followed
by a closing quote or bracket. Spans are compared by their words, ignoring whitespace.

A passage pasted into the middle of a sentence may contain too few complete sentences to fill a
window. Spans therefore also include word windows selected by winnowing (Schleimer et al., 2003),
as well as each full text, regardless of length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    struct,
    when,
)

from termsieve.llm.batches import (
    select_id_and_text,
    map_chunks,
    offsets_to_group_ids,
    iter_chunks,
)
from termsieve.llm.words import (
    MULTIPLIER,
    Words,
    argsort_within_groups,
    is_first_in_group,
    mix,
    split_words,
)
from termsieve.operators.joins import join_skewed
from termsieve.sources.scratch import materialize, supersede

_REMOVAL_SCHEMA = (
    "struct<text: string, removed_sentences: bigint, removed_words: bigint>"
)


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds for the spans checked for duplicates, in addition to full texts.

    A sentence window needs at least ``sentences`` sentences; raise ``words`` to exempt windows
    with fewer words. Any passage of ``passage_words`` words, regardless of sentence boundaries,
    also contains an anchor span of ``anchor_words`` words.
    """

    sentences: int = 3
    words: int = 1
    passage_words: int = 50
    anchor_words: int = 35


class Spans(NamedTuple):
    """Span offsets and hashes for a batch of texts.

    Sentence ``s`` covers words ``sentences[s]:sentences[s + 1]``, span ``i`` covers words
    ``first[i]:end[i]``, and text ``t`` contains spans ``bounds[t]:bounds[t + 1]``, in order.
    """

    words: Words
    sentences: np.ndarray
    first: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _sentence_bounds(words: Words) -> np.ndarray:
    last_pos = words.ends - 1
    last_pos -= np.isin(words.data[last_pos], list(b"\"')]")) & (
        last_pos > words.starts
    )
    ends_sentence = np.isin(words.data[last_pos], list(b".!?"))
    line_ends = np.searchsorted(
        words.ends, np.flatnonzero(words.data == ord("\n")), "right"
    )
    ends_sentence[line_ends[line_ends > 0] - 1] = True
    return np.concatenate([[0], np.flatnonzero(ends_sentence) + 1])


def _make_rolling_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes rolling hashes of the windows ``hashes[start:end]``."""
    powers = np.cumprod(np.full(len(hashes), MULTIPLIER, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(MULTIPLIER, -1, 1 << 64), np.uint64))
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return lambda start, end: mix(
        (prefix_sums[end] - prefix_sums[start]) * inverses[start]
    )


def _sentence_runs(
    offsets: np.ndarray, bounds: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the shortest qualifying window starting at, and the shortest ending at, each sentence.

    ``offsets`` and ``bounds`` are the word offsets of the sentences and texts, respectively.
    These windows cover every sentence of any longer window, so no others need to be hashed.
    """
    text_bounds = np.searchsorted(offsets, bounds)
    text_ids = offsets_to_group_ids(text_bounds)
    indices = np.arange(len(offsets) - 1)
    ends = np.maximum(
        indices + rule.sentences, np.searchsorted(offsets, offsets[:-1] + rule.words)
    )
    starts = np.searchsorted(offsets, offsets[1:] - rule.words, "right") - 1
    starts = np.minimum(starts, indices + 1 - rule.sentences)
    forward_windows = np.array([indices, ends])[:, ends <= text_bounds[text_ids + 1]]
    backward_windows = np.array([starts, indices + 1])[
        :, starts >= text_bounds[text_ids]
    ]
    return offsets[np.hstack([forward_windows, backward_windows])]


def _anchor_runs(hasher: Callable, bounds: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Select the minimum-hash word windows of every passage (winnowing)."""
    length = rule.anchor_words
    num_candidates = rule.passage_words - rule.anchor_words + 1
    starts = np.arange(bounds[-1] - length + 1)
    hashes = hasher(starts, starts + length)
    hashes *= starts + length <= bounds[offsets_to_group_ids(bounds)[starts] + 1]
    min_hashes = np.pad(hashes, num_candidates - 1)
    for reducer in [np.minimum] * (num_candidates - 1) + [np.maximum] * (
        num_candidates - 1
    ):
        min_hashes = reducer(min_hashes[:-1], min_hashes[1:])
    anchor_starts = starts[(hashes == min_hashes) & (hashes > 0)]
    return np.array([anchor_starts, anchor_starts + length])


def find_spans(texts: pa.StringArray, rule: SpanRule) -> Spans:
    """Find and hash the spans in a batch of texts."""
    words = split_words(texts)
    offsets = _sentence_bounds(words)
    hasher = _make_rolling_hasher(words.hashes())
    windows = _sentence_runs(offsets, words.bounds, rule), _anchor_runs(
        hasher, words.bounds, rule
    )
    whole_texts = np.array([words.bounds[:-1], words.bounds[1:]])[
        :, np.diff(words.bounds) > 0
    ]
    starts, ends = np.hstack([*windows, whole_texts])
    starts, ends = np.divmod(np.unique_counts(starts << 32 | ends).values, 1 << 32)
    hashes = hasher(starts, ends).view(np.int64)
    return Spans(
        words, offsets, starts, ends, hashes, np.searchsorted(starts, words.bounds)
    )


def _remove_spans(spans: Spans, row: int, span_indices: np.ndarray) -> dict:
    """Remove the given spans from text ``row`` and return the text with its removal counts.

    Of the two separators around a removed passage, the one with more newlines is kept.
    """
    words, offsets = spans.words, spans.sentences
    starts = spans.first[span_indices]
    ends = np.maximum.accumulate(spans.end[span_indices])
    gaps = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][gaps])
    ends = np.append(ends[:-1][gaps], ends[-1:])
    segments = []
    segment_start = words.offsets[row]
    separator = b""
    for start, end in zip(starts, ends):
        if start > words.bounds[row]:
            segments += [
                separator,
                words.data[segment_start : words.ends[start - 1]].tobytes(),
            ]
            separator = words.data[
                words.ends[start - 1] : words.starts[start]
            ].tobytes()
        if end == words.bounds[row + 1]:
            break
        segment_start = words.starts[end]
        next_separator = words.data[words.ends[end - 1] : segment_start].tobytes()
        separator = separator and max(
            separator, next_separator, key=lambda sep: sep.count(b"\n")
        )
    else:
        segments += [
            separator,
            words.data[segment_start : words.text_end(row)].tobytes(),
        ]
    sentence_counts = (
        np.searchsorted(offsets, ends, "right") - 1 - np.searchsorted(offsets, starts)
    )
    return {
        "text": b"".join(segments).decode(errors="replace"),
        "removed_sentences": sentence_counts.clip(0).sum(),
        "removed_words": (ends - starts).sum(),
    }


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Materialize ``(doc_id, seen)`` for documents that contain a duplicate span.

    ``seen`` lists the span hashes that also occur in a document with a smaller id.
    """

    def get_distinct_spans(chunk: pa.RecordBatch) -> list:
        spans = find_spans(chunk["text"], rule)
        order, run_bounds = argsort_within_groups(spans.hashes, spans.bounds)
        doc_ids = chunk["doc_id"].take(
            offsets_to_group_ids(spans.bounds)[run_bounds[:-1]]
        )
        return [spans.hashes[order[run_bounds[:-1]]], doc_ids, np.diff(run_bounds) > 1]

    rows = select_id_and_text(docs).dropna()
    spans = map_chunks(
        rows, get_distinct_spans, "span bigint, doc_id bigint, twice boolean"
    )
    duplicates = spans.groupBy("span").agg(
        expr("min(doc_id) AS first_id"), expr("sum(if(twice, 2, 1)) AS times")
    )
    duplicates = materialize(duplicates.filter("times > 1"))
    duplicates_by_doc = (
        join_skewed(spans, duplicates, ["span"], "times", "doc_id")
        .filter("doc_id > first_id OR twice")
        .groupBy("doc_id")
        .agg(expr("collect_list(span) FILTER (WHERE doc_id > first_id) AS seen"))
    )
    return supersede(duplicates, duplicates_by_doc)


def _with_deduplicated_text(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return ``(row, cut)``: each input row as a struct and its deduplication result, if any."""

    @arrow_udf(_REMOVAL_SCHEMA)
    def deduplicate(texts: pa.Array, seen_hashes: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        batch = pa.record_batch(
            {"at": np.arange(len(texts)), "text": texts, "seen": seen_hashes}
        )
        for chunk in iter_chunks([batch.drop_null()]):
            spans = find_spans(chunk["text"], rule)
            is_repeat = ~is_first_in_group(spans.hashes, spans.bounds)
            for row, (batch_index, seen) in enumerate(
                zip(chunk["at"].to_pylist(), chunk["seen"])
            ):
                idx = np.arange(spans.bounds[row], spans.bounds[row + 1])
                to_remove = idx[
                    is_repeat[idx] | np.isin(spans.hashes[idx], seen.values.to_numpy())
                ]
                results[batch_index] = _remove_spans(spans, row, to_remove)
        fields = {
            "text": pa.string(),
            "removed_sentences": pa.int64(),
            "removed_words": pa.int64(),
        }
        return pa.array(results, pa.struct(fields))

    rows = docs.select(struct("*").alias("row"), "doc_id")
    rows = rows.join(_find_duplicate_spans(docs, rule), "doc_id", "left")
    affected_text = when(isnotnull("seen"), col("row.text").cast("string"))
    # A generator blocks filter pushdown, so the UDF runs once per text regardless of later steps.
    return rows.select(
        "row", explode(array(deduplicate(affected_text, "seen"))).alias("cut")
    )


def cut_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``(doc_id, text, removed_sentences, removed_words)`` for every row.

    A sentence is removed if it lies in a qualifying window that already occurred, either in a
    document with a smaller id or earlier in the same document. Duplicate anchor spans are removed
    too. Only previously seen words are removed, and a later copy of a full text becomes empty.

    Texts with no duplicates or no words are preserved byte for byte, as are null texts and rows
    with a null id. Rows that share an id are not deduplicated against each other. Empty input
    produces no rows.
    """
    return _with_deduplicated_text(select_id_and_text(docs), rule).selectExpr(
        "row.doc_id",
        "coalesce(cut.text, row.text) AS text",
        "coalesce(cut.removed_sentences, 0) AS removed_sentences",
        "coalesce(cut.removed_words, 0) AS removed_words",
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Deduplicate ``text`` as in :func:`cut_repeated_spans`, preserving all rows and columns."""
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    return _with_deduplicated_text(docs, rule).select(row.alias("row")).select("row.*")
