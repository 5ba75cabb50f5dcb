"""Helpers for comparing Spark results with DuckDB results or rows computed in Python."""

import math
from concurrent.futures import ThreadPoolExecutor

import duckdb
from pyspark.sql.pandas.types import to_arrow_schema

from tests.corpora import SCHEMAS


def _sort_rows(rows):
    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(map(tuple, rows), key=non_float_key)


def _values_match(value, wanted):
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-8)
    return value == wanted


def run_concurrently(check, cases):
    """Run a check on all cases concurrently; small Spark jobs spend most of their time waiting."""
    with ThreadPoolExecutor(len(cases)) as pool:
        futures = {case: pool.submit(check, case) for case in cases}
    for case, future in futures.items():
        if error := future.exception():
            error.add_note(f"in the case {case}")
            raise error


def on_corpora(*names):
    """Turn ``check(spark, data_dir)`` into a test that runs on each named data directory."""

    def decorator(check):
        def test(spark, request):
            data_dirs = [request.getfixturevalue(f"{name}_dir") for name in names]
            run_concurrently(lambda data_dir: check(spark, data_dir), data_dirs)

        return test

    return decorator


def arrow_to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result, expected):
    """Assert that the DataFrame has the expected rows, ignoring order and float rounding."""
    actual = _sort_rows(arrow_to_tuples(result.toArrow()))
    expected = _sort_rows(expected)
    for row, wanted in zip(actual, expected):
        assert len(row) == len(wanted) and all(
            map(_values_match, row, wanted)
        ), f"{row} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, data_dir):
    """Run a DuckDB query against a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result."""
    expected = run_sql(sql, data_dir)
    schema = to_arrow_schema(result.schema)
    assert (schema.names, schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(result, arrow_to_tuples(expected))
