"""Three-stage report pipeline that persists each stage so an interrupted run can resume."""

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.counting import counts_from_table
from termsieve.operators.selection import DEFAULT_TOP_K
from termsieve.plans.report_jobs import corpus_size, count_corpus, generate_report
from termsieve.sources.count_files import (
    scan_counts,
    scan_sizes,
    scan_totals,
    write_totals,
)
from termsieve.sources.files import check_output_file, exists

log = logging.getLogger(__name__)


def work_folder(
    work_root: str, run_id: str, input_path: str, stopword_path: str | None
) -> str:
    """Return the working directory of a run.

    The name includes a hash of the input paths, so reusing a run ID with different paths does
    not pick up stale stage outputs.
    """
    paths_hash = hashlib.sha256(repr((input_path, stopword_path)).encode()).hexdigest()[
        :12
    ]
    return f"{work_root}/run-{run_id}-{paths_hash}"


def staged_report_run(
    spark: SparkSession,
    input_path: str,
    stopword_path: str | None,
    output_path: str,
    k: int = DEFAULT_TOP_K,
    work_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Count the corpus, extract the totals, then score the terms and write the report.

    Counts and totals are kept in a directory under ``work_root`` (default ``<output_path>.work``).
    A failed stage aborts the run. Rerunning with the logged ``run_id`` skips completed stages;
    a stage's output is only renamed to its final path once it is complete.

    Returns the report's ``(line_no, line)`` rows, with the corpus's ``n`` and ``n_categories``.
    """
    check_output_file(spark, output_path, input_path, stopword_path)
    run_id = run_id or uuid.uuid4().hex
    work_dir = work_folder(
        work_root or f"{output_path}.work", run_id, input_path, stopword_path
    )
    counts_path = f"{work_dir}/counts"
    totals_path = f"{work_dir}/totals.tsv"
    log.info("run %s works in %s", run_id, work_dir)

    if not exists(spark, counts_path):
        log.info("counting %s", input_path)
        count_corpus(spark, input_path, stopword_path, counts_path)
    if not exists(spark, totals_path):
        log.info("extracting the totals")
        write_totals(scan_sizes(spark, counts_path), totals_path)
    totals = scan_totals(spark, totals_path, counts_path)
    size = corpus_size(totals)
    log.info("scoring %d documents in %d categories", *size)
    counts = counts_from_table(scan_counts(spark, counts_path), totals)
    report = generate_report(counts, output_path, k)
    return report.selectExpr(
        "*", f"{size.n}L AS n", f"{size.n_categories}L AS n_categories"
    )
