"""Build the report from review files, in one run or as three jobs with intermediate files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.counting import Counts, count_table, counts_from_table
from termsieve.operators.report import write_report
from termsieve.operators.selection import DEFAULT_TOP_K, select
from termsieve.sources.count_files import (
    scan_counts,
    scan_sizes,
    scan_totals,
    write_counts,
    write_totals,
)
from termsieve.sources.files import check_output_file, read_text_file
from termsieve.sources.review_files import scan_reviews
from termsieve.sources.scratch import materialize, release
from termsieve.sources.stopwords import scan_stopwords

log = logging.getLogger(__name__)


class CorpusSize(NamedTuple):
    """Document and category counts of a corpus."""

    n: int
    n_categories: int


def _count_files(
    spark: SparkSession, input_path: str, stopword_path: str | None
) -> DataFrame:
    return count_table(
        scan_reviews(spark, input_path), scan_stopwords(spark, stopword_path)
    )


def generate_report(counts: Counts, output_path: str, k: int) -> DataFrame:
    """Write a report of the top ``k`` terms per category, and return its ``(line_no, line)``."""
    top_terms = materialize(select(counts, k))
    write_report(top_terms, output_path)
    release(top_terms)
    return read_text_file(counts.pairs.sparkSession, output_path)


def chi_square_report(
    spark: SparkSession,
    input_path: str,
    stopword_path: str | None,
    output_path: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Report each category's top ``k`` terms by chi-square, scanning the review files once.

    ``input_path`` is a comma-separated list of files, globs or directories (read recursively).
    Malformed and unlabelled lines are skipped. Any report at ``output_path`` is overwritten.
    Returns the written file as ``(line_no, line)`` rows.
    """
    check_output_file(spark, output_path, input_path, stopword_path)
    counts = materialize(_count_files(spark, input_path, stopword_path))
    report = generate_report(counts_from_table(counts), output_path, k)
    release(counts)
    return report


def count_corpus(
    spark: SparkSession, input_path: str, stopword_path: str | None, output_path: str
) -> DataFrame:
    """Aggregate review files into a new directory of count files, and read the counts back."""
    write_counts(_count_files(spark, input_path, stopword_path), output_path)
    return scan_counts(spark, output_path)


def corpus_size(sizes: DataFrame) -> CorpusSize:
    """Return the number of documents and categories in a count table."""
    totals = sizes.selectExpr(
        "nvl(sum(if(kind = 'n', doc_count, 0)), 0)", "count_if(kind = 'c')"
    )
    return CorpusSize(*totals.first())


def corpus_totals_file(
    spark: SparkSession, counts_path: str, totals_path: str
) -> DataFrame:
    """Extract the corpus and category sizes from count files into a totals file.

    Logs the document and category counts, and returns the file as ``(line_no, line)`` rows.
    """
    check_output_file(spark, totals_path, counts_path)
    sizes = scan_sizes(spark, counts_path)
    write_totals(sizes, totals_path)
    log.info("%d documents in %d categories", *corpus_size(sizes))
    return read_text_file(spark, totals_path)


def report_from_counts(
    spark: SparkSession,
    counts_path: str,
    totals_path: str,
    output_path: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write the report from count files and their totals file, and return its lines."""
    check_output_file(spark, output_path, counts_path, totals_path)
    totals = scan_totals(spark, totals_path, counts_path)
    return generate_report(
        counts_from_table(scan_counts(spark, counts_path), totals), output_path, k
    )
