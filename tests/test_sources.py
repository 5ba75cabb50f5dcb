"""Test reading and writing review files, count files, totals and versioned stores."""

import json
import os
import random
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termsieve.sources import scratch
from termsieve.sources.count_files import (
    parse_counts,
    scan_counts,
    scan_totals,
    write_counts,
    write_totals,
)
from termsieve.sources.files import new_folder, read_text_file, write_text_file
from termsieve.sources.review_files import classify_lines
from termsieve.sources.splits import repartition_if_needed
from termsieve.sources.versions import VersionedStore
from tests import brute_force
from tests.compare import assert_rows
from tests.corpora import EDGE_CASE_COUNT_LINES, EDGE_CASE_REVIEW_LINES

COUNT_TABLE_SCHEMA = "kind string, term string, category string, doc_count bigint"
EDGE_CASE_NAMES = ["Toy", " ", "tab\t7", "line\nbreak", 'quote"\\', "É🎲", "]\t1"]


def _lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def _assert_classified_like_python(spark, lines):
    expected = [(line, *brute_force.classify(line)) for line in lines]
    assert_rows(classify_lines(_lines_df(spark, lines)), expected)


def test_edge_case_review_lines(spark):
    _assert_classified_like_python(spark, EDGE_CASE_REVIEW_LINES)


def test_fields_with_duplicate_keys_or_huge_numbers_are_treated_as_non_strings(spark):
    values = ['{"a": 1, "a": 2}', "1e999", "9" * 60, "[NaN, {}]", "-Infinity"]
    lines = [f'{{"category": {value}}}' for value in values]
    lines += [f'{{"reviewText": {value}, "category": "Toy"}}' for value in values]
    _assert_classified_like_python(spark, lines)


def test_lines_of_any_size_are_accepted(spark):
    fields = [f'"reviewText": "{"x" * 21_000_000}"', f'"n": {"9" * 1200}']
    fields += [f'"deep": {"[" * 1100}{"]" * 1100}', f'"reviewText": {"9" * 1200}']
    fields += [
        f'"reviewText": "1{"x" * 21_000_000}"',
        f'"reviewText": "7", "n": {"9" * 1200}',
    ]
    lines = _lines_df(spark, [f'{{"category": "Toy", {field}}}' for field in fields])
    result = classify_lines(lines).selectExpr("status", "length(review_text)")
    assert_rows(
        result, [("accepted", size) for size in (21_000_000, 0, 0, 0, 21_000_001, 1)]
    )


def test_fuzzed_review_lines(spark):
    """Intentionally corrupt lines by inserting and deleting fragments of JSON syntax."""
    rng = random.Random(1)
    tokens = [
        *'{}[]",:\\ \t+-.0eI',
        "null",
        "NaN",
        "INF",
        '"category":',
        '"reviewText":',
        "\\u00",
    ]
    lines = set()
    while len(lines) < 20_000:
        line = rng.choice(EDGE_CASE_REVIEW_LINES)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice([*tokens, ""])
                + line[pos + rng.choice([0, 0, 1, 4]) :]
            )
        if "\\ud" not in line:
            lines.add(line)
    _assert_classified_like_python(spark, list(lines))


_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=4,
)
_OBJECTS = st.dictionaries(
    st.sampled_from(["category", "reviewText", "other"]), _VALUES
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(objects=st.lists(_OBJECTS, min_size=10, max_size=30), escape=st.booleans())
def test_json_decoding_matches_python(spark, objects, escape):
    lines = [json.dumps(value, ensure_ascii=escape) for value in objects]
    _assert_classified_like_python(spark, lines)


def test_parse_counts_skips_malformed_records(spark):
    expected = [
        ("t", "plot", "Book", 2),
        ("t", "orphan", "Unsized", 4),
        ("t", "zero", "Toy", 0),
        ("t", "toomany", "Toy", 450),
        ("c", "", "Toy", 1),
    ]
    assert_rows(parse_counts(_lines_df(spark, EDGE_CASE_COUNT_LINES)), expected)


def test_counts_and_totals_round_trip(spark, tmp_path):
    totals = [("n", "", "", 2**40)] + [
        ("c", "", name, len(name)) for name in EDGE_CASE_NAMES
    ]
    rows = totals + [("t", "\x01" * 50_000, name, 1) for name in EDGE_CASE_NAMES]
    df = spark.createDataFrame(rows, COUNT_TABLE_SCHEMA)
    write_counts(df, f"{tmp_path}/counts")
    write_totals(df, f"{tmp_path}/totals")
    assert_rows(scan_counts(spark, f"{tmp_path}/counts"), rows)
    assert_rows(scan_totals(spark, f"{tmp_path}/totals"), totals)


def test_write_text_file_sorts_lines_and_overwrites_target(spark, tmp_path):
    target = tmp_path / "new folder" / "out.txt"
    for size in (30, 12):
        lines = (
            spark.range(size)
            .repartition(4)
            .selectExpr("id", "repeat('é', 11 - id) AS line")
        )
        write_text_file(lines, ["id"], str(target))
    expected = ["é" * length for length in range(11, -1, -1)]
    assert target.read_text() == "".join(f"{line}\n" for line in expected)
    assert_rows(read_text_file(spark, str(target)), list(enumerate(expected, start=1)))


def test_failed_write_preserves_target_and_removes_staging_files(spark, tmp_path):
    (tmp_path / "out.txt").write_text("earlier\n")
    failing_df = spark.range(1).selectExpr("id", "string(raise_error('stop')) AS line")
    with pytest.raises(Exception, match="stop"):
        write_text_file(failing_df, ["id"], f"{tmp_path}/out.txt")
    assert os.listdir(tmp_path) == ["out.txt"]
    assert (tmp_path / "out.txt").read_text() == "earlier\n"


def test_existing_folders_are_never_replaced(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        write_text_file(_lines_df(spark, ["x"]), ["line"], str(tmp_path))
    with pytest.raises(FileExistsError), new_folder(spark, str(tmp_path)):
        pass


def test_version_publish_is_atomic(spark, tmp_path):
    versions = VersionedStore(spark, str(tmp_path))
    with pytest.raises(KeyError), versions.publish(0) as folder:
        spark.range(3).write.parquet(f"{folder}/table")
        assert versions.numbers() == []
        raise KeyError
    with pytest.raises(FileNotFoundError):
        versions.read("table")


def test_concurrent_publish_of_same_version_rejects_second_commit(spark, tmp_path):
    versions = VersionedStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="already exists"), versions.publish(
        0
    ) as slow_writer_dir:
        spark.range(3).write.parquet(f"{slow_writer_dir}/table")
        with versions.publish(0) as fast_writer_dir:
            spark.range(5).write.parquet(f"{fast_writer_dir}/table")
    assert versions.read("table").count() == 5


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in file


def test_checkpoint_folder_is_required_on_cluster():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session)


def test_repartitions_only_scans_with_too_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(100, numPartitions=1).write.parquet(f"{tmp_path}/one")
    spark.range(100, numPartitions=cores).write.parquet(f"{tmp_path}/many")
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("one", "many")
    )
    assert repartition_if_needed(single_file_df).rdd.getNumPartitions() == cores
    assert repartition_if_needed(multi_file_df) is multi_file_df


def test_supersede_deletes_only_managed_scratch_tables(spark, tmp_path):
    external_df = scratch.store(spark.range(3), f"{tmp_path}/given")
    scratch_df = scratch.supersede(external_df, external_df)
    files = [file.removeprefix("file://") for file in scratch_df.inputFiles()]
    assert all(map(os.path.exists, files))
    assert scratch.supersede(scratch_df, scratch_df).count() == external_df.count() == 3
    assert not any(map(os.path.exists, files))
