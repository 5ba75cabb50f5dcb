"""Test jobs that can be expressed in SQL against their DuckDB reference queries."""

import pytest

from termsieve.llm import queries, queries_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["near_duplicate_classes", "backoff_scores"])
def test_job_matches_reference_sql(spark, medium_dir, name):
    result = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), medium_dir)
