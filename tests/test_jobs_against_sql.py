"""Tests that each DataFrame job matches its DuckDB reference query, where one exists."""

import importlib
import importlib.util

import pytest

from termsieve.catalog import discover_dataframe_jobs
from tests.compare import assert_matches_sql, run_concurrently


def _jobs_with_sql():
    for name, job in discover_dataframe_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            sql_module = importlib.import_module(f"{job.__module__}_sql")
            if sql := getattr(sql_module, name.upper(), None):
                yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize("job, sql", list(_jobs_with_sql()))
def test_job_matches_reference_sql(spark, job, sql, small_dir, odd_dir, empty_dir):
    def check(data_dir):
        assert_matches_sql(job(spark, data_dir), sql, data_dir)

    run_concurrently(check, [small_dir, odd_dir, empty_dir])
