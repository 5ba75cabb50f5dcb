"""Column expressions that extract tokens, terms and bigrams from text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Token delimiters, written as the contents of regex character classes. Java's \s and \d
# cover ASCII only, and Java 17 predates the Kawi, Tangsa and Nag Mundari digits.
WHITESPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
DIGITS = r"\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"
SYMBOLS = re.escape(r"""()[]{}.!?,;:+=-_"'`~#@&*%€$§\/""")
DELIMITERS = WHITESPACE + DIGITS + SYMBOLS

MIN_TERM_LENGTH = 2


def lowercase_text(text: Column | str) -> Column:
    """Lowercase text using Unicode's default case mapping; null becomes an empty string."""
    return lower(coalesce(text, lit("")))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace, whereas ``trim`` strips only spaces."""
    return regexp_replace(text, f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def split_tokens(
    text: Column | str, min_length: int = 1, delimiters: str = DELIMITERS
) -> Column:
    """Split text into lowercase tokens of at least ``min_length`` code points, preserving order."""
    if min_length < 1:
        raise ValueError(f"min_length must be at least 1, not {min_length}")
    token_char = f"[^{delimiters}]"
    if delimiters == DELIMITERS:
        # Equivalent class that checks the most common characters first, halving the run time.
        token_char = f"[a-z[[^ ,.]&&{token_char}]]"
    return regexp_extract_all(
        lowercase_text(text), lit(f"{token_char}{{{min_length},}}"), 0
    )


def distinct_terms(
    text: Column | str = "text",
    min_length: int = MIN_TERM_LENGTH,
    delimiters: str = DELIMITERS,
) -> Column:
    """Return distinct tokens of at least ``min_length``, for counting document frequency."""
    return array_distinct(split_tokens(text, min_length, delimiters))


def distinct_bigrams(
    text: Column | str = "text", min_length: int = MIN_TERM_LENGTH
) -> Column:
    """Return distinct space-separated bigrams in which both tokens meet ``min_length``."""
    joined_tokens = concat(lit(" "), array_join(split_tokens(text), " "))
    token_pattern = f"[^ ]{{{min_length},}}"
    bigram_pattern = f" (?=({token_pattern} {token_pattern}))"
    return array_distinct(regexp_extract_all(joined_tokens, lit(bigram_pattern), 1))
