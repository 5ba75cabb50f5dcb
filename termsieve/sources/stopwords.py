"""Readers for stopword lists: one word per line, ignoring case and surrounding whitespace."""

import logging

from pyspark.sql import DataFrame, SparkSession

from termsieve.functions.text import lowercase_text, strip_whitespace

log = logging.getLogger(__name__)


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Return a normalized ``term`` per non-blank ``line``. Duplicates are harmless and are kept."""
    words = lines.select(lowercase_text(strip_whitespace("line")).alias("term"))
    return words.filter("term != ''")


def scan_stopwords(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read stopwords from a UTF-8 text file, or warn and return ``None`` if no path is given."""
    if path is None:
        log.warning("no stopword file was named, so no stopwords are removed")
        return None
    return parse_stopwords(spark.read.text(path, recursiveFileLookup=True).toDF("line"))
