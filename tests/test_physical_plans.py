"""Regression tests for the physical plan properties that jobs rely on to scale."""

import re
from collections import Counter

import pytest

from termsieve.models import product_audit
from termsieve.operators.components import connected_components
from termsieve.operators.counting import count_table
from termsieve.operators.documents import join_term_lookup
from termsieve.plans import (
    classifiers,
    classifiers_sql,
    corpus,
    corpus_sql,
    criteria,
    dictionary,
    dictionary_sql,
    labels,
    labels_sql,
)
from termsieve.sources import scratch
from termsieve.sources.review_files import parse_reviews
from termsieve.sources.tables import load_reviews, read_table
from tests.compare import assert_matches_sql, assert_rows, run_concurrently


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.collect()
    return _plan(df).split("\n+- == Initial Plan ==")[0]


def _shuffle_join_keys(plan):
    keys = re.findall(r"(?:SortMergeJoin|ShuffledHashJoin)\S* \[(.*?)\]", plan)
    return {re.sub(r"#\d+L?", "", names) for names in keys}


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each scratch table written during the test."""
    plans, store = [], scratch.store
    monkeypatch.setattr(
        scratch, "store", lambda df, path: plans.append(_plan(df)) or store(df, path)
    )
    return plans


def test_skewed_keys_are_split_when_auto_broadcast_is_disabled(
    spark, odd_dir, as_if_large
):
    def check(job):
        plan = _final_plan(job(spark, odd_dir))
        assert _shuffle_join_keys(plan) and not _shuffle_join_keys(plan) & {
            "category",
            "chi2",
        }
        assert job is criteria.significant_terms or re.search(
            "WindowGroupLimit .*Partial", plan
        )

    jobs = [
        corpus.top_terms,
        criteria.significant_terms,
        criteria.category_pair_contrast,
    ]
    run_concurrently(check, jobs)


def test_category_term_pairs_of_common_terms_are_not_shuffled_by_term(
    spark, odd_dir, as_if_large
):
    result = labels.top_terms_by_product(spark, odd_dir)
    assert result.collect()
    stages = (
        result._jdf.queryExecution()
        .executedPlan()
        .context()
        .stageCache()
        .values()
        .iterator()
    )
    n_shuffled_pairs = 0
    while stages.hasNext():
        exchange = stages.next().plan()
        is_partitioned_by_term = exchange.toString().startswith(
            "Exchange hashpartitioning(term"
        )
        if is_partitioned_by_term and "category" in exchange.schema().fieldNames():
            n_shuffled_pairs += (
                exchange.metrics().apply("shuffleRecordsWritten").value()
            )
    assert n_shuffled_pairs == 0


@pytest.mark.parametrize("has_marks", [False, True])
def test_document_markers_do_not_cause_partition_skew(spark, as_if_large, has_marks):
    markers = spark.range(4000).selectExpr(
        "id AS review_id", "if(id = 0, 'kite', '') AS term"
    )
    lookup = spark.range(1 + has_marks).selectExpr(
        "1 AS found", "if(id = 0, 'kite', '') AS term"
    )
    joined = join_term_lookup(markers, lookup, has_marks=has_marks)
    rows = joined.selectExpr("found", "spark_partition_id() AS task").collect()
    assert (
        len(rows) == 4000
        and sum(row.found or 0 for row in rows) == 1 + 3999 * has_marks
    )
    assert max(Counter(row.task for row in rows).values()) < 1400


def test_joins_on_high_degree_nodes_are_salted(spark, as_if_large, stored_plans):
    edges = spark.range(300).selectExpr("id", "300L AS hub")
    assert_rows(connected_components(edges, 100), [(node, 0) for node in range(1, 301)])
    assert _shuffle_join_keys("\n".join(stored_plans)) == {"node, salt"}


def test_review_text_is_not_sorted_or_repeatedly_tokenized(
    spark, odd_dir, stored_plans
):
    dictionary.low_redundancy_terms(spark, odd_dir, k=3)
    assert sum("regexp_extract_all" in plan for plan in stored_plans) == 1
    criteria.permutation_score_thresholds(spark, odd_dir)
    assert not any(
        "rangepartitioning(xxhash" in p and "review_text" in p for p in stored_plans
    )
    assert "Sort" not in _plan(load_reviews(spark, odd_dir))


@pytest.mark.parametrize("most_counts", [0, 10**6])
def test_product_audit_repartitions_by_product_before_aggregating(
    spark, odd_dir, monkeypatch, most_counts
):
    monkeypatch.setattr(product_audit, "MAX_BROADCAST_COUNTS", most_counts)
    monkeypatch.setattr(product_audit, "ROWS_PER_TASK", 200)
    audit = classifiers.misfiled_products(spark, odd_dir)
    agg_input_plan = _plan(audit).split("partial_sum(if", 1)[1]
    shuffle = re.search(r"- Exchange (.*)", agg_input_plan)[1]
    assert int(re.match(r"hashpartitioning\(product_id#\d+, (\d+)\)", shuffle)[1]) > 4
    assert_matches_sql(audit, classifiers_sql.MISFILED_PRODUCTS, odd_dir)


def test_planning_over_many_files_triggers_no_spark_job(spark, odd_dir, tmp_path):
    for name in ("reviews", "stopword_lines"):
        read_table(spark, odd_dir, name).repartition(40).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    jobs_before = get_job_count()
    corpus.top_terms(spark, str(tmp_path))
    assert get_job_count() == jobs_before


def test_top_terms_runs_in_jvm_and_reduces_map_side(spark, small_dir):
    plan = _plan(corpus.top_terms(spark, small_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
    assert re.search(
        r"keys=\[category#\d+, term#\d+\], functions=\[partial_count", plan
    )
    assert re.search(r"WindowGroupLimit .*, 75, Partial", plan)
    assert plan.count("regexp_extract_all") == 1


def test_scans_prune_columns_and_push_down_category_filter(spark, small_dir):
    scans = re.findall(
        r"FileScan parquet \[category.*", _plan(corpus.top_terms(spark, small_dir))
    )
    assert all("Not(EqualTo(category,))" in scan for scan in scans)
    assert {scan.split("ReadSchema: ")[1] for scan in scans} == {
        "struct<category:string>",
        "struct<category:string,review_text:string>",
    }


def test_materialized_top_terms_scan_text_and_labels_once_each(
    spark, odd_dir, monkeypatch
):
    plans, store = [], scratch.store

    def record_plan(df, path):
        plans.append(_final_plan(df))
        return store(df, path)

    monkeypatch.setattr(scratch, "store", record_plan)
    monkeypatch.setattr(corpus, "store", record_plan)
    top_terms = corpus.review_lists(spark, odd_dir)
    columns = "category", "term", "term_rank", "a", "f_t", "chi2"
    assert_matches_sql(top_terms.select(*columns), corpus_sql.TOP_TERMS, odd_dir)
    has_label_only_scan = [
        bool(re.search(r"FileScan parquet \[category#\d+\]", p)) for p in plans
    ]
    assert has_label_only_scan == [True, False] and "ReusedExchange" in plans[0]


def test_stopword_anti_join_runs_after_aggregation_without_broadcast(
    spark, small_dir, configure
):
    plan = _plan(corpus.review_counts(spark, small_dir).pairs)
    assert plan.index("partial_count") < plan.index("LeftAnti")
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = _plan(corpus.review_counts(spark, small_dir).pairs)
    assert plan.index("LeftAnti") < plan.index("partial_count")


def test_raw_lines_are_parsed_once_and_counted_in_one_shuffle(spark, small_dir):
    plan = _plan(
        count_table(parse_reviews(read_table(spark, small_dir, "review_lines")))
    )
    assert plan.count("from_json(StructField(items") == plan.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
def test_results_match_reference_sql_when_broadcast_is_disabled(spark, odd_dir):
    sql_by_job = {
        corpus.term_document_frequency: corpus_sql.TERM_DOCUMENT_FREQUENCY,
        labels.top_terms_by_product: labels_sql.TOP_TERMS_BY_PRODUCT,
        dictionary.dictionary_size_sweep: dictionary_sql.DICTIONARY_SIZE_SWEEP,
        dictionary.selected_term_cooccurrence: dictionary_sql.SELECTED_TERM_COOCCURRENCE,
    }

    def check(job):
        assert_matches_sql(job(spark, odd_dir), sql_by_job[job], odd_dir)

    run_concurrently(check, sql_by_job)
