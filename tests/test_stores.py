"""Test count, review and selection stores under replays, out-of-order input and failures."""

import gzip
import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from termsieve.operators.shards import merge_shards
from termsieve.plans import maintenance_sql as sql
from termsieve.plans.drift import quarterly_top_terms
from termsieve.plans.maintenance import (
    count_changes_from_edits,
    ingest_review_lines,
    upsert_new_file_counts,
)
from termsieve.sources import files
from termsieve.sources.count_files import parse_counts
from termsieve.sources.tables import TABLES, load_stopwords, read_table
from termsieve.stores import reviews as review_stores
from termsieve.stores.file_counts import FileCountStore
from termsieve.streaming.edits import SelectionStore
from tests.brute_force import Corpus, classify
from tests.compare import assert_matches_sql, assert_rows
from tests.corpora import make_reviews, read_rows, write_tables


def _raise_interrupted(*_, **__):
    raise InterruptedError


def test_skipped_lines_are_stored_verbatim(spark, odd_dir, tmp_path):
    ingest_review_lines(spark, odd_dir, f"{tmp_path}/lines")
    lines = [
        (row["line"], classify(row["line"])[0])
        for row in read_rows(odd_dir, "review_lines")
    ]
    skipped = spark.read.parquet(f"{tmp_path}/lines").filter("status != 'accepted'")
    assert_rows(
        skipped.select("line", "status"), [row for row in lines if row[1] != "accepted"]
    )


@pytest.mark.parametrize("data_dir", ["medium", "odd"], indirect=True)
def test_merged_shards(spark, data_dir):
    merged = merge_shards(read_table(spark, data_dir, "count_lines"))
    assert_matches_sql(merged, sql.MERGE_COUNT_SHARDS, data_dir)


def test_files_are_counted_exactly_once_across_failures_and_retries(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = FileCountStore(spark, str(tmp_path), load_stopwords(spark, odd_dir))
    store.start(parse_counts(read_table(spark, odd_dir, "count_lines")))
    lines = read_table(spark, odd_dir, "review_lines")
    assert store.absorb(lines.filter("source_file > 'in/4'")) == 3
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "_rename", _raise_interrupted)
        store.absorb(lines)
    store.start()
    assert [store.absorb(lines), store.absorb(lines)] == [4, 0]
    assert store.files().count() == 7
    assert_matches_sql(store.counts(), sql.UPSERT_NEW_FILE_COUNTS, odd_dir)


def test_incremental_upsert_reads_only_new_files(spark, tmp_path):
    documents = [("Toy", "red kite"), ("Book", "red cover"), ("Toy", "red kite")]
    (tmp_path / "in").mkdir()
    for index, (category, text) in enumerate(documents):
        line = json.dumps({"category": category, "reviewText": text})
        file = tmp_path / "in" / f"drop [{index}] 100%.jsonl.gz"
        file.write_bytes(gzip.compress(line.encode()))
        counts = upsert_new_file_counts(
            spark, f"{tmp_path}/in", None, f"{tmp_path}/store"
        )
        file.write_bytes(b"corrupted for the test: opening this again would fail")
    assert_rows(counts.drop("added"), Corpus(documents).count_table())


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_reviews_and_counts_are_independent_of_edit_arrival_order(
    spark, odd_dir, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(review_stores, "MAX_BROADCAST_IDS", broadcast_ids)
    edits = read_table(spark, odd_dir, "review_edits")
    store = review_stores.CountedReviewStore(spark, str(tmp_path))
    store.start(read_table(spark, odd_dir, "reviews"))
    assert store.apply(edits.filter("day(edited_at) = 3"))
    store.compact()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "_rename", _raise_interrupted)
        store.apply(edits)
    assert store.apply(edits.filter("day(edited_at) < 3"))
    assert store.apply(edits)
    assert store.apply(edits) == 0

    assert_matches_sql(store.reviews(), sql.APPLY_REVIEW_EDITS, odd_dir)
    recounted = Corpus(store.reviews().select("category", "review_text").collect())
    assert_rows(store.counts(), recounted.count_table())


def test_one_edit_reads_one_bucket_and_writes_only_deltas(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(review_stores, "REVIEWS_PER_BUCKET", 30)
    store = review_stores.CountedReviewStore(spark, str(tmp_path))
    store.start(read_table(spark, odd_dir, "reviews"))
    before = store.reviews().collect()
    target_bucket, *other_buckets = sorted(tmp_path.glob("version-*/states/bucket=*"))
    deleted_id = (
        spark.read.parquet(str(target_bucket))
        .filter("category != ''")
        .first()
        .review_id
    )
    for file in (file for bucket in other_buckets for file in bucket.glob("part-*")):
        file.write_bytes(b"corrupted for the test: opening this would fail")

    edit = (1, deleted_id, "delete", None, None, datetime(2022, 1, 1))
    assert len(other_buckets) >= 8 and store.apply(
        spark.createDataFrame([edit], TABLES["review_edits"])
    )
    written_tables = {table.name for table in Path(store.versions.folder(1)).iterdir()}
    assert written_tables == {"edits", "changes", "deltas"}
    remaining = Corpus(
        (row.category, row.review_text) for row in before if row.review_id != deleted_id
    )
    assert_rows(store.counts(), remaining.count_table())


def _create_edits_df(spark, *edits):
    """Build a DataFrame from ``(edit_id, review_id, edit_kind, category, review_text, day or None)``."""
    rows = [(*edit, day and datetime(2022, 1, day)) for *edit, day in edits]
    return spark.createDataFrame(rows, TABLES["review_edits"])


def _create_reviews_df(spark, *rows):
    return spark.createDataFrame(
        rows, "review_id bigint, category string, review_text string"
    )


def test_refresh_scans_each_stored_table_once(spark, tmp_path, monkeypatch, configure):
    store = SelectionStore(spark, str(tmp_path))
    store.start(
        _create_reviews_df(spark, (1, "Toy", "red kite"), (2, "Book", "red cover"))
    )
    store.apply(_create_edits_df(spark, (1, 3, "upsert", "Toy", "ball", 1)))

    plans, write_parquet = {}, DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[Path(path).name] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        write_parquet(writer, path)

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    store.apply(_create_edits_df(spark, (2, 3, "upsert", "Toy", "drum", 2)))
    assert plans["changes"].count("/changes]") == 1
    assert "".join(plans.values()).count("/counts]") == 1
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:kind#\d+, )?term", plans["lists"]
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "first_store", [SelectionStore, review_stores.CountedReviewStore]
)
def test_top_terms_reflect_edge_case_edits_with_or_without_stored_totals(
    spark, tmp_path, first_store
):
    rows = [(2, "Book", "red"), (3, "Book", None), (4, None, "red"), (5, "Map", "red")]
    first_store(spark, str(tmp_path)).start(
        _create_reviews_df(spark, *2 * [(1, "Toy", "red kite")], *rows)
    )
    store = SelectionStore(spark, str(tmp_path))
    undated = (1, 2, "upsert", "Book", "cover", None)
    deletion = (2, 5, "delete", None, None, 5)
    assert store.apply(_create_edits_df(spark, undated, deletion, deletion)) == 2
    assert store.apply(_create_edits_df(spark)) == 0
    late = (3, 5, "upsert", "Map", "road", 1)
    null_id = (4, None, "upsert", "Toy", "red", 1)
    null_text = (5, 1, "upsert", "Toy", None, 2)
    labelled = (6, 4, "upsert", "Pen", "red ink", 2)
    assert (
        store.apply(
            _create_edits_df(spark, undated, late, null_id, null_text, labelled)
        )
        == 3
    )

    remaining = [
        ("Toy", None),
        ("Book", "cover"),
        ("Book", None),
        ("Pen", "red ink"),
        ("Toy", "red"),
    ]
    corpus = Corpus(remaining)
    expected = [
        (*pair, corpus.a[pair], float(score)) for pair, score in corpus.scores.items()
    ]
    assert_rows(store.lists().select("category", "term", "a", "chi2"), expected)


def test_replayed_edits_produce_no_count_changes(spark, odd_dir, tmp_path):
    assert count_changes_from_edits(spark, odd_dir, str(tmp_path)).count() > 0
    assert count_changes_from_edits(spark, odd_dir, str(tmp_path)).count() == 0


def test_rerun_overwrites_only_requested_quarters(spark, tmp_path):
    def run_job(words_by_month, quarters=()):
        reviews = [
            {
                **row,
                "review_id": 2 * month + index,
                "reviewed_at": datetime(2022, month, 1),
            }
            for month, word in words_by_month.items()
            for index, row in enumerate(make_reviews(("Toy", word), ("Book", "")))
        ]
        data_dir = write_tables(tmp_path / f"data-{len(quarters)}", reviews=reviews)
        top_terms = quarterly_top_terms(
            spark, data_dir, output=f"{tmp_path}/lists", quarters=quarters
        )
        return top_terms.selectExpr("quarter(quarter_start)", "term", "previous_rank")

    first = run_job({1: "kite", 4: "ball", 7: "kite", 10: "kite"})
    assert_rows(
        first, [(1, "kite", None), (2, "ball", None), (3, "kite", None), (4, "kite", 1)]
    )
    second = run_job(
        {3: "drum", 6: "kite", 7: "drum"}, [date(2022, 4, 1), date(2022, 10, 1)]
    )
    assert_rows(second, [(1, "kite", None), (2, "kite", 1), (3, "kite", 1)])
