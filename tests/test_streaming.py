"""Streaming results match batch results regardless of arrival order, crashes and restarts."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termsieve.plans.corpus import review_lists
from termsieve.plans.report_jobs_sql import CHI_SQUARE_REPORT
from termsieve.sources import files, scratch
from termsieve.streaming import counts, edits, folders, ingest, tagging, weekly
from termsieve.streaming import results_sql as sql
from tests.brute_force import Corpus
from tests.compare import assert_matches_sql, assert_rows
from tests.corpora import read_rows

NUM_BATCHES = 3


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class StreamRestartHarness:
    """Feeds a table to a stream in randomized batches, simulating crashes and restarts."""

    def __init__(self, data_dir, work_dir, monkeypatch):
        self.data_dir = data_dir
        self.monkeypatch = monkeypatch
        self.arrivals = f"{work_dir}/arrivals"
        self.output = f"{work_dir}/output"
        self.stopwords = f"{work_dir}/stopwords"
        Path(self.arrivals).mkdir()
        words = (row["line"] for row in read_rows(data_dir, "stopword_lines"))
        Path(self.stopwords).write_text("\n".join(words))

    def _deliver(self, table_name, batch_id, as_text):
        rows = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
        rows = rows.take(
            random.Random(0).sample(range(len(rows)), len(rows))[batch_id::NUM_BATCHES]
        )
        if as_text:
            Path(self.arrivals, f"{batch_id}.jsonl").write_text(
                "\n".join(rows["line"].to_pylist())
            )
        else:
            pq.write_table(rows, f"{self.arrivals}/{batch_id}.parquet")

    def run(self, table_name, start_query, as_text=False, publishes=True):
        self._deliver(table_name, 0, as_text)
        start_query().awaitTermination()
        self._deliver(table_name, 1, as_text)
        if publishes:
            # Simulate a crash just before the batch's output is published.
            with self.monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(files, "_rename", lambda *_, **__: 1 / 0)
                start_query().awaitTermination()
        start_query().awaitTermination()
        # Simulate a crash after the output is written but before Spark commits the batch.
        for filename in ("1", ".1.crc"):
            Path(self.output, "checkpoint", "commits", filename).unlink()
        self._deliver(table_name, 2, as_text)
        start_query().awaitTermination()


@pytest.fixture
def stage(odd_dir, tmp_path, monkeypatch):
    return StreamRestartHarness(odd_dir, tmp_path, monkeypatch)


@pytest.fixture(scope="module")
def lists_path(spark, odd_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('stored')}/lists"
    review_lists(spark, odd_dir, output=path)
    return path


def test_ingest_status_counts_match_batch(spark, stage):
    lines_df = spark.readStream.schema("source_file string, line string").parquet(
        stage.arrivals
    )
    stage.run(
        "review_lines",
        lambda: ingest.start_ingest(lines_df, stage.output),
        publishes=False,
    )
    assert_matches_sql(
        ingest.line_status_counts(spark, stage.output),
        sql.LINE_STATUS_COUNTS,
        stage.data_dir,
    )


def test_text_lines_are_stored_with_source_file(spark, stage):
    Path(stage.arrivals, "a.jsonl").write_text('{"category": "Toy"}\n\n{cut')
    folders.watch_lines(spark, stage.arrivals, stage.output).awaitTermination()
    stored_df = spark.read.parquet(f"{stage.output}/lines").filter(
        "source_file LIKE '%/a.jsonl'"
    )
    expected = [
        ("accepted", None, "Toy"),
        ("blank", "", None),
        ("malformed", "{cut", None),
    ]
    assert_rows(stored_df.select("status", "line", "category"), expected)


def test_refreshed_report_matches_batch(spark, stage, tmp_path):
    paths = stage.arrivals, stage.stopwords, f"{tmp_path}/report", stage.output
    stage.run(
        "review_lines", lambda: counts.start_report_refresh(spark, *paths), as_text=True
    )
    assert_matches_sql(
        files.read_text_file(spark, paths[2]), CHI_SQUARE_REPORT, stage.data_dir
    )


def test_report_updates_incrementally_without_rereading_files(spark, stage, tmp_path):
    documents = [("Toy", "red kite"), ("Book", "red cover"), ("Book", "cover kite")]
    query = counts.start_report_refresh(
        spark,
        stage.arrivals,
        None,
        f"{tmp_path}/report",
        stage.output,
        interval="50 milliseconds",
    )
    try:
        for file_count, (category, text) in enumerate(documents, start=1):
            temp_file = tmp_path / "draft"
            temp_file.write_text(json.dumps({"category": category, "reviewText": text}))
            input_file = temp_file.rename(Path(stage.arrivals, str(file_count)))
            while len([p for p in query.recentProgress if p.numInputRows]) < file_count:
                query.processAllAvailable()
            assert (tmp_path / "report").read_text() == Corpus(
                documents[:file_count]
            ).report()
            input_file.unlink()
    finally:
        query.stop()


@pytest.mark.parametrize("batches_per_total", [2, 20])
def test_distinct_counts_match_batch(spark, stage, monkeypatch, batches_per_total):
    monkeypatch.setattr(counts, "BATCHES_PER_TOTAL", batches_per_total)
    paths = stage.arrivals, stage.stopwords, stage.output
    stage.run("reviews", lambda: folders.watch_counts(spark, *paths))
    assert_matches_sql(
        counts.running_counts(spark, paths[2]), sql.DISTINCT_COUNTS, stage.data_dir
    )
    assert "RocksDB" in Path(stage.output, "checkpoint", "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_weekly_counts_match_batch(spark, stage, lists_path):
    paths = stage.arrivals, lists_path, stage.output
    stage.run("reviews", lambda: folders.watch_weeks(spark, *paths))
    assert_matches_sql(
        weekly.weekly_counts(spark, stage.output), sql.WEEKLY_COUNTS, stage.data_dir
    )
    assert_matches_sql(
        weekly.set_aside(spark, stage.output).select("review_id", "reason"),
        """SELECT review_id, if(reviewed_at IS NULL, 'undated', 'late') reason FROM reviews
        WHERE category <> '' AND (received_at <= reviewed_at + INTERVAL 7 DAY) IS NOT TRUE""",
        stage.data_dir,
    )


def test_tags_match_batch(spark, stage, lists_path):
    paths = stage.arrivals, lists_path, stage.output
    stage.run("reviews", lambda: folders.watch_tags(spark, *paths))
    assert_matches_sql(
        tagging.stored_tags(spark, stage.output), sql.REVIEW_TAGS, stage.data_dir
    )


@pytest.fixture
def toy_lists(spark, tmp_path):
    rows = [
        ("Toy", "kite", 1.0),
        ("Toy", "red", 1.0),
        ("Book", "red", 1.0),
        ("Map", "red", -1.0),
    ]
    term_lists_df = spark.createDataFrame(
        rows, "category string, term string, excess double"
    )
    return scratch.store(term_lists_df, f"{tmp_path}/lists")


def test_tagging_handles_nulls_duplicates_and_empty_batches(
    spark, tmp_path, toy_lists, monkeypatch
):
    plans, original_store = [], scratch.store
    monkeypatch.setattr(
        scratch,
        "store",
        lambda df, path: plans.append(_get_executed_plan(df))
        or original_store(df, path),
    )
    schema = "review_id bigint, category string, review_text string"
    kite_review = (1, None, "red kite")
    null_id_review = (None, "Toy", "kite")
    batches = [
        [
            kite_review,
            kite_review,
            (2, "Toy", None),
            (3, "Map", "red"),
            null_id_review,
            null_id_review,
        ],
        [
            kite_review,
            (3, "Map", "red"),
            (3, "Map", "red"),
            (4, "", ""),
            (4, "", ""),
            null_id_review,
        ],
        [],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        tagging.start_tagging(
            stream_df, f"{tmp_path}/lists", f"{tmp_path}/out"
        ).awaitTermination()

    expected = [(1, "Toy", 2), (2, None, 0), (3, "Book", 1), (4, None, 0)]
    expected += [(None, "Toy", 2), (None, "Toy", 1)]
    assert_rows(tagging.stored_tags(spark, f"{tmp_path}/out"), expected)
    assert {plan.count("InMemoryTableScan") for plan in plans} == {1}


def test_tagging_uses_one_shuffle_and_one_sort(spark, toy_lists):
    reviews_df = spark.createDataFrame(
        [(1, "red kite")], "review_id bigint, text string"
    )
    plan = _get_executed_plan(tagging.tag_reviews(reviews_df, toy_lists))
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1


def test_top_terms_match_batch_after_edits(spark, stage, monkeypatch):
    monkeypatch.setattr(edits, "BATCHES_PER_COMPACTION", 2)
    paths = (
        f"{stage.data_dir}/reviews.parquet",
        stage.arrivals,
        stage.stopwords,
        stage.output,
    )
    stage.run("review_edits", lambda: folders.watch_edits(spark, *paths))
    selection_store = edits.SelectionStore(spark, stage.output)
    assert selection_store.versions.since_last("states") == [3, 4]
    top_terms_df = selection_store.lists().select(
        "category", "term", "term_rank", "a", "chi2"
    )
    assert_matches_sql(top_terms_df, sql.EDITED_TOP_TERMS, stage.data_dir)
