"""Tests for tokenization, term and bigram extraction, and stopword loading."""

import sys
import unicodedata

import pytest
from pyspark.sql.functions import array_join, sort_array

from termsieve.functions.text import distinct_bigrams, distinct_terms, split_tokens
from termsieve.sources.stopwords import scan_stopwords
from tests import brute_force

EXPECTED_TERMS = {
    "Don't STOP-me_now": "don me now stop",
    "mp3 4k x264abc": "abc mp",
    "a<b> x^2 c|d |": "a<b> c|d x^",
    "5€off §12 US$": "off us",
    "Café ÜBER straße": "café straße über",
    "one\xa0two\tthree\x1cfour one": "four one three two",
    "ab٣cd": "ab cd",
    "it’s “fine”": "it’s “fine”",
    "&quot;hi&quot;": "hi quot",
    "back\\slash/path": "back path slash",
    "😀 😀😀": "😀😀",
    "ΟΔΟΣ İ": "i̇ οδος",
    "": "",
    None: "",
}


def _evaluate_expression(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(map(tuple, df.select("text", expression).collect()))


def test_distinct_terms_match_expected(spark):
    assert (
        _evaluate_expression(
            spark, EXPECTED_TERMS, array_join(sort_array(distinct_terms()), " ")
        )
        == EXPECTED_TERMS
    )


def test_tokenization_matches_reference_for_all_assigned_unicode_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "z".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    actual = _evaluate_expression(spark, texts, split_tokens("text"))
    assert actual == {text: brute_force.tokens(text) for text in texts}


def test_long_text_is_not_truncated(spark):
    text = "word " * 300_000 + "x" * 100_000 + " last"
    assert _evaluate_expression(spark, [text], distinct_terms())[text] == [
        "word",
        "x" * 100_000,
        "last",
    ]


def test_delimiters_and_min_length_are_configurable(spark):
    actual = _evaluate_expression(
        spark, ["mp3xa-b c"], distinct_terms("text", min_length=1, delimiters="x ")
    )
    assert actual == {"mp3xa-b c": ["mp3", "a-b", "c"]}
    with pytest.raises(ValueError):
        split_tokens("text", min_length=0)


def test_bigrams_overlap_and_do_not_span_short_tokens(spark):
    expected = {
        "ab, cd;ef": ["ab cd", "cd ef"],
        "ab ab ab": ["ab ab"],
        "ab x cd 😀 ef": [],
        "ab 12 cd": ["ab cd"],
        "ab": [],
        None: [],
    }
    assert _evaluate_expression(spark, expected, distinct_bigrams()) == expected


def test_stopwords_are_stripped_and_lowercased(spark, tmp_path):
    (tmp_path / "words").write_text("The\n and\t\n\nthe\r\n\xa0BOOK　\ntwo words")
    stopwords = {
        row.term for row in scan_stopwords(spark, f"{tmp_path}/words").collect()
    }
    assert stopwords == {"the", "and", "book", "two words"}
