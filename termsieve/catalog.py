"""Registry of jobs, keyed by CLI command name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from termsieve.plans import (
    categories,
    classifiers,
    corpus,
    criteria,
    dictionary,
    drift,
    estimates,
    labels,
    maintenance,
    manifest,
    report_jobs,
    staged_run,
    steps,
    stopword_review,
    vectors,
)
from termsieve.streaming import counts, folders

MODULES = (
    corpus,
    maintenance,
    labels,
    drift,
    criteria,
    stopword_review,
    dictionary,
    categories,
    estimates,
    vectors,
    classifiers,
    steps,
)


def get_path_jobs() -> dict[str, Callable]:
    """Return the jobs that take each input path as a separate argument."""
    return {
        "report": report_jobs.chi_square_report,
        "count": report_jobs.count_corpus,
        "totals": report_jobs.corpus_totals_file,
        "score": report_jobs.report_from_counts,
        "staged": staged_run.staged_report_run,
        "manifest": manifest.multi_input_run_manifest,
        "select": labels.top_terms_of_table,
        "validate": maintenance.validate_count_files,
        "merge": maintenance.merge_count_shards,
        "absorb": maintenance.upsert_new_file_counts,
        "watch-report": counts.start_report_refresh,
        "watch-lines": folders.watch_lines,
        "watch-counts": folders.watch_counts,
        "watch-weeks": folders.watch_weeks,
        "watch-tags": folders.watch_tags,
        "watch-edits": folders.watch_edits,
    }


def _is_dataframe_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_data_dir = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return takes_data_dir and signature.return_annotation is DataFrame


def discover_dataframe_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions in ``modules``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _is_dataframe_job(member)
    }
