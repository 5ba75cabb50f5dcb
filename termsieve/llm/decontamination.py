"""Detect benchmark items in documents, including variants with different numbers, names and units.

Texts are split on whitespace, and words are lowercased and stripped of surrounding punctuation.
Each text is then tokenized in two ways: verbatim, and as a template in which numbers, units, names
and pronouns are typed slots. Sliding windows over both are hashed and joined to the benchmark's.
Matches at the same offset form an alignment, which counts if it is long enough and fills the
item's slots consistently. A slot-only window would match every numeric table, so it is compared
only at the offsets found by the item's other windows.

There is no lexicon of names, so any run of capitalised words is treated as a name slot.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from termsieve.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    select_id_and_text,
    map_chunks,
    places,
)
from termsieve.llm.words import mix, hash_trailing_ngrams, split_words
from termsieve.sources.scratch import materialize

LITERAL, NUMBER, UNIT, PRONOUN, NAME, LONG_NAME = range(6)
WINDOW = 8
MIN_PARTIAL_LITERALS = 3
FILTER_BITS = 26
CHUNK_BYTES = 2 << 20

# Words that become slots, in addition to numerals and capitalised words. Units must follow a number.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint
    quart gallon second minute hour day week month year cent dollar euro degree""".split()
UNIT_FORMS = (
    """mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l s sec min h hr hrs mph
    km/h m/s percent % yen usd eur gbp °c °f""".split()
)
PRONOUNS = "he she him her his hers himself herself".split()

_UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]
_PUNCTUATION = (
    "".join(sorted(set(string.punctuation) - set("$%+-=<>/^"))) + "“”‘’„«»¿¡…"
)
_WINDOWS_SCHEMA = """id bigint, window bigint, as_template boolean, at bigint, kinds array<tinyint>,
    words array<bigint>"""


class TokenizedTexts(NamedTuple):
    """Per-token arrays: source text index, symbol used in window hashes, kind and word hash."""

    text: np.ndarray
    symbols: np.ndarray
    kinds: np.ndarray
    words: np.ndarray


def _to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _classify_words(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, token kinds and template symbols of non-empty words."""
    lowered = pc.utf8_lower(words)
    hashes = split_words(lowered).hashes()
    kinds = np.zeros(len(hashes), np.int8)
    kinds[_to_numpy_mask(pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)))] = NAME
    for kind, lexicon in ((PRONOUN, PRONOUNS), (UNIT, _UNITS), (NUMBER, NUMBER_WORDS)):
        kinds[_to_numpy_mask(pc.is_in(lowered, pa.array(lexicon)))] = kind
    symbols = np.where(kinds == LITERAL, hashes, mix(kinds.astype(np.uint64)))
    has_digit = _to_numpy_mask(pc.match_substring_regex(lowered, "[0-9]"))
    number_pattern = (
        rf"^-?[$€£¥]?[0-9]+([.,:/][0-9]+)*(st|nd|rd|th|{'|'.join(UNIT_FORMS)})?$|[0-9]+"
    )
    shapes = pc.replace_substring_regex(lowered.filter(has_digit), number_pattern, "0")
    number_symbol = mix(np.array([NUMBER], np.uint64))
    is_plain_number = _to_numpy_mask(pc.equal(shapes, "0"))
    symbols[has_digit] = np.where(
        is_plain_number, number_symbol, split_words(shapes).hashes()
    )
    kinds[has_digit] = NUMBER
    return hashes, kinds, symbols


def tokenize_texts(texts: pa.StringArray) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the verbatim and template tokenizations. Each distinct word is classified once."""
    token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    vocab = pc.utf8_trim(encoded.dictionary, _PUNCTUATION)
    is_word = _to_numpy_mask(pc.not_equal(vocab, ""))
    no_trailing_punct = _to_numpy_mask(
        pc.equal(pc.utf8_rtrim(encoded.dictionary, _PUNCTUATION), encoded.dictionary)
    )
    is_title_case = _to_numpy_mask(pc.utf8_is_title(vocab))
    codes = encoded.indices.to_numpy()
    text_idx = pc.list_parent_indices(token_lists).to_numpy()[is_word[codes]]
    codes = codes[is_word[codes]]
    word_idx = (np.cumsum(is_word) - 1)[codes]
    hashes, kinds, symbols = (
        column[word_idx] for column in _classify_words(vocab.filter(is_word))
    )
    verbatim = TokenizedTexts(text_idx, hashes, np.zeros_like(kinds), hashes)

    has_previous = np.diff(text_idx, prepend=-1) == 0
    non_units = np.flatnonzero(
        (kinds == UNIT) & ~(has_previous & (np.roll(kinds, 1) == NUMBER))
    )
    kinds[non_units] = np.where(is_title_case[codes[non_units]], NAME, LITERAL)
    name_symbol = mix(np.array([NAME], np.uint64))
    symbols[non_units] = np.where(
        kinds[non_units] == NAME, name_symbol, hashes[non_units]
    )
    continues_name = (
        (kinds == NAME)
        & has_previous
        & np.roll((kinds == NAME) & no_trailing_punct[codes], 1)
    )
    kinds[np.roll(continues_name, -1)] = LONG_NAME
    return verbatim, TokenizedTexts(
        *(column[~continues_name] for column in (text_idx, symbols, kinds, hashes))
    )


def _extract_windows(df: DataFrame, bitmap: Broadcast | None = None) -> DataFrame:
    """Extract hashed token windows from ``(id, text)`` rows, optionally filtered by ``bitmap``.

    A text's tokenization is dropped if none of its remaining windows contains a literal word,
    since it cannot anchor an alignment.
    """

    def hash_windows(tokens: TokenizedTexts, as_template: bool) -> list[np.ndarray]:
        positions = places(sizes_to_offsets(np.bincount(tokens.text)))
        hashes = hash_trailing_ngrams(tokens.symbols, positions, WINDOW) + np.uint64(
            as_template
        )
        keep = positions >= WINDOW - 1
        if bitmap:
            bit = (hashes >> 64 - FILTER_BITS).view(np.int64)
            keep &= bitmap.value[bit >> 6] >> (bit & 63) & 1 == 1
        token_idx = np.flatnonzero(keep)[:, None] + np.arange(1 - WINDOW, 1)
        text_idx = tokens.text[token_idx[:, 0]]
        token_idx = token_idx[
            np.isin(
                text_idx, text_idx[(tokens.kinds[token_idx] == LITERAL).any(axis=1)]
            )
        ]
        first, last = token_idx[:, 0], token_idx[:, -1]
        flags = np.full(len(token_idx), as_template)
        contents = tokens.kinds[token_idx].ravel(), tokens.words[
            token_idx
        ].ravel().view(np.int64)
        return [
            tokens.text[first],
            hashes[last].view(np.int64),
            flags,
            positions[first],
            *contents,
        ]

    def process_chunk(chunk: pa.RecordBatch) -> list:
        parts = map(hash_windows, tokenize_texts(chunk["text"]), (False, True))
        text_idx, *windows, kinds, words = map(np.concatenate, zip(*parts))
        offsets = np.arange(len(text_idx) + 1) * WINDOW
        return [
            chunk["id"].take(text_idx),
            *windows,
            to_list_array(offsets, kinds),
            to_list_array(offsets, words),
        ]

    df = df.toDF("id", "text")
    return map_chunks(df, process_chunk, _WINDOWS_SCHEMA, size=CHUNK_BYTES)


def _build_bitmap_filter(windows: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap of window hashes. More items only add false positives."""
    bits = windows.selectExpr(f"shiftrightunsigned(window, {64 - FILTER_BITS}) AS bit")
    cells = bits.groupBy(F.expr("bit DIV 64 AS cell"))
    cells = cells.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap)


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join document windows ``d`` to matching item windows ``b``, with their offset as ``shift``."""
    doc_windows = doc_windows.selectExpr(
        "id AS doc_id", "at", "window", "as_template", "(kinds, words) AS d"
    )
    item_windows = item_windows.selectExpr(
        "id AS item_id", "window", "as_template", "(at, kinds, words) AS b"
    )
    item_windows = item_windows.withColumn("worded", array_contains("b.kinds", LITERAL))
    anchors = doc_windows.join(item_windows.filter("worded"), ["window", "as_template"])
    anchors = anchors.withColumn("shift", F.expr("at - b.at"))
    slot_only_matches = (
        anchors.filter("as_template")
        .selectExpr("doc_id", "item_id AS item", "shift")
        .distinct()
        .join(item_windows.filter("NOT worded"), F.expr("item <=> item_id"))
        .withColumn("at", F.expr("b.at + shift"))
        .join(doc_windows, ["doc_id", "at", "window", "as_template"])
    )
    return anchors.unionByName(slot_only_matches.drop("item"))


def _count_distinct(expr: str, *kinds: int) -> Column:
    return size(collect_set(when(col("kind").isin(*kinds), F.expr(expr))))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_tokens: int = 13
) -> DataFrame:
    """Return ``(doc_id, item_id, matched_tokens, reparameterised)`` for each benchmark leak.

    A document leaks an item of ``benchmark (item_id, text)`` if they align on ``min_tokens``
    tokens, or on all of a shorter item. In a template match, a name or unit that the item repeats
    must be substituted consistently, and distinct names must stay distinct. Numbers are
    unconstrained. A leak is ``reparameterised`` if such an alignment has different slot values
    and is longer than any verbatim alignment.

    An alignment must contain ``MIN_PARTIAL_LITERALS`` literal words or cover the whole template.
    A template with no literal words or fewer than ``WINDOW`` tokens, such as a capitalised title,
    would match unrelated texts, so these items are only matched verbatim.

    Null texts and documents with a null id are ignored, as are items shorter than ``WINDOW``
    words, which would match by chance. Duplicate rows have no effect. Empty input returns no rows.
    """
    items = benchmark.select(col("item_id").cast("bigint"), col("text").cast("string"))
    items = materialize(_extract_windows(items))
    item_lengths = items.groupBy("id", "as_template").agg(
        F.expr(f"max(at) + {WINDOW} AS extent")
    )
    doc_windows = materialize(
        _extract_windows(select_id_and_text(docs).dropna(), _build_bitmap_filter(items))
    )
    tokens = (
        _join_matching_windows(doc_windows, items)
        .withColumn("i", explode(sequence(lit(0), lit(WINDOW - 1))))
        .selectExpr(
            "doc_id",
            "item_id",
            "as_template",
            "shift",
            "b.at + i AS at",
            "greatest(b.kinds[i], d.kinds[i]) AS kind",
            "b.words[i] AS asked",
            "d.words[i] AS given",
        )
    )
    slots_consistent = _count_distinct("(asked, given)", NAME, UNIT) == _count_distinct(
        "asked", NAME, UNIT
    )
    names_distinct = _count_distinct("asked", NAME) == _count_distinct("given", NAME)
    alignments = tokens.groupBy("doc_id", "item_id", "as_template", "shift").agg(
        size(collect_set("at")).cast("bigint").alias("tokens"),
        _count_distinct("at", LITERAL).alias("literals"),
        F.expr("every(asked = given) AS verbatim"),
        (slots_consistent & names_distinct).alias("consistent"),
    )
    item_lengths = item_lengths.toDF("item", "reading", "extent")
    return (
        alignments.filter("consistent")
        .join(item_lengths, F.expr("item_id <=> item AND as_template = reading"))
        .filter(col("tokens") >= least("extent", lit(min_tokens)))
        .filter(f"tokens = extent OR literals >= {MIN_PARTIAL_LITERALS}")
        .groupBy("doc_id", "item_id")
        .agg(F.max(struct("tokens", "verbatim")).alias("best"))
        .selectExpr(
            "doc_id",
            "item_id",
            "best.tokens AS matched_tokens",
            "NOT best.verbatim AS reparameterised",
        )
    )


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, matched_tokens, reparameterised)`` for each row."""
    leaks = find_leaks(docs, benchmark, **options).groupBy("doc_id")
    leaks = leaks.agg(
        F.expr("sort_array(collect_list(item_id)) AS item_ids"),
        F.expr("max(matched_tokens) AS matched_tokens"),
        F.expr("any(reparameterised) AS reparameterised"),
    )
    return (
        select_id_and_text(docs)
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(matched_tokens, 0) AS matched_tokens",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    leaks = materialize(
        find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    )
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "anti")
