"""Test term scoring, tie-breaking and ranking."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from termsieve import select_terms
from termsieve.operators.joins import join_skewed_split, join_skewed
from termsieve.operators.ranking import (
    number_rows,
    running_minimum,
    running_total,
    top_k,
)
from termsieve.operators.report import format_category_lines
from termsieve.operators.scoring import EXCESS_SIGN, chi_square, unevenness
from termsieve.operators.selection import rank_terms
from tests import brute_force
from tests.compare import assert_rows

MARGINS_SCHEMA = "a bigint, f_t bigint, n_c bigint, n bigint"


def _random_margins(count):
    rng = random.Random(3)
    for _ in range(count):
        n = rng.randint(3, 10 ** rng.randint(1, 13))
        f_t = rng.randint(1, n - 1)
        n_c = rng.randint(1, n - 1)
        yield rng.randint(max(0, f_t + n_c - n), min(f_t, n_c)), f_t, n_c, n
        yield f_t * n_c // n, f_t, n_c, n


def test_scores_are_correctly_rounded_up_to_ten_trillion_documents(spark):
    margins = spark.createDataFrame(list(_random_margins(10_000)), MARGINS_SCHEMA)
    for *counts, excess, chi2, sign in (
        chi_square(margins).selectExpr("*", EXCESS_SIGN).collect()
    ):
        a, f_t, n_c, n = counts
        assert chi2 == float(brute_force.chi2(*counts))
        assert excess == float(a * n - f_t * n_c)
        assert sign == (excess > 0) - (excess < 0)


@pytest.mark.parametrize("scale", [1, 7919, 1_000_003, 10**10 + 19])
def test_equal_scores_from_different_counts_are_ordered_by_term(spark, scale):
    tied = [
        (1, 3),
        (1, 7),
        (2, 7),
        (2, 12),
        (4, 16),
        (4, 21),
        (5, 21),
        (5, 25),
        (6, 27),
    ]
    assert len({brute_force.chi2(a, f_t, 6, 28) for a, f_t in tied}) == 1
    rows = [
        ("C", f"t{rank}", a * scale, f_t * scale, 6 * scale, 28 * scale)
        for rank, (a, f_t) in enumerate(tied, start=1)
    ]
    margins = spark.createDataFrame(
        rows[::-1], f"category string, term string, {MARGINS_SCHEMA}"
    )
    ranked = rank_terms(chi_square(margins), 8).select("term", "term_rank")
    assert_rows(ranked, [(f"t{rank}", rank) for rank in range(1, 9)])


def test_unevenness_does_not_overflow(spark):
    n = 10**12
    rows = [("even", n // 8, n // 4, n // 2, n)] * 2 + [
        ("lopsided", n // 4, n // 4, n // 4, n)
    ]
    result = unevenness(spark.createDataFrame(rows, f"term string, {MARGINS_SCHEMA}"))
    assert_rows(result, [("even", n // 4, 0.0), ("lopsided", n // 4, 0.75)])


def test_score_formatting_rounds_exact_value_half_to_even(spark):
    scores = [
        0.0,
        0.03125,
        0.00015,
        0.00005,
        13083.12345,
        24953292.321713373,
        3e11 + 0.03125,
    ]
    scores += [(2 * step + 1) / 20_000 for step in range(0, 400_000, 97)]
    rows = [("C", "t", rank, score) for rank, score in enumerate(scores)]
    ranked = spark.createDataFrame(
        rows, "category string, term string, term_rank long, chi2 double"
    )
    entries = format_category_lines(ranked).first().line.split(" ")[1:]
    assert entries == [f"t:{score:.4f}" for score in scores]


@pytest.mark.parametrize("many_labels", [False, True])
def test_select_terms_with_custom_schema(spark, many_labels):
    rows = [
        (0, "red apple THE"),
        (0, "red cherry"),
        (1, "the green apple"),
        (1, None),
        (None, "x"),
    ]
    df = spark.createDataFrame(rows, "colour int, words string")
    top_terms = select_terms(
        df, "words", "colour", k=2, stopwords=["The"], many_labels=many_labels
    )
    expected = [
        ("0", "red", 1, 2, 2, 4.0),
        ("0", "cherry", 2, 1, 1, 4 / 3),
        ("1", "green", 1, 1, 1, 4 / 3),
        ("1", "apple", 2, 1, 2, 0.0),
    ]
    assert_rows(top_terms, expected)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_with_small_and_large_k(spark, k):
    df = spark.range(4000).selectExpr("id", "id > 1 AS is_large")
    expected = [(1, False, 1), (0, False, 2)] + [
        (3999 - i, True, i + 1) for i in range(k)
    ]
    assert_rows(top_k(df, ["is_large"], [desc("id")], k, "place"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_aggregates_span_partitions(spark):
    values = [float(value) for value in random.Random(5).sample(range(10_000), 500)]
    df = spark.createDataFrame(
        list(enumerate(values)), "id bigint, value double"
    ).repartition(3)
    df = number_rows(df, [desc("id")], "number", start=0)
    df = running_total(df, ["id"], "value", "total")
    df = running_minimum(df, ["id"], "value", "least")
    columns = (
        range(500),
        values,
        range(499, -1, -1),
        accumulate(values),
        accumulate(values, min),
    )
    assert_rows(df, list(zip(*columns)))


@pytest.mark.usefixtures("as_if_large")
def test_skewed_join_matches_left_join_and_distributes_hot_key(spark):
    df = spark.range(4000).selectExpr("id", "if(id < 3000, 0, id) AS key")
    lookup = df.filter("key < 3990").groupBy("key").count()
    joined = join_skewed(df, lookup, ["key"], "count", "id", hot_keys=2)
    assert_rows(
        joined, df.join(lookup, "key", "left").select(*joined.columns).collect()
    )
    partition_counts = joined.groupBy(spark_partition_id()).agg(
        F.count("count").alias("rows")
    )
    assert partition_counts.selectExpr("max(rows)").first()[0] < 1500


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_keys", [0, 3, 1000])
def test_split_join_preserves_null_unmatched_and_duplicate_keys(spark, hot_keys):
    df = spark.range(400).selectExpr("if(id < 300, nullif(id % 3, 0), id) AS key")
    lookup = df.filter("key IS NULL OR key < 390").groupBy("key").count()
    joined = join_skewed_split(df, lookup, ["key"], "count", hot_keys)
    assert_rows(joined, df.join(lookup, "key", "left").collect())
    assert_rows(
        join_skewed_split(df.limit(0), lookup.limit(0), ["key"], "count", hot_keys), []
    )


@pytest.mark.usefixtures("as_if_large")
def test_many_labels_with_missing_text_and_duplicate_rows(spark):
    rows = [
        ("a", "red kite"),
        ("a", "red kite"),
        ("a", None),
        ("b", "red ball"),
        ("c", ""),
    ]
    rows += [(None, "kite"), ("", "ball")]
    df = spark.createDataFrame(rows, "label string, text string")
    corpus = brute_force.Corpus(rows)
    expected = [
        (*pair, corpus.a[pair], float(score)) for pair, score in corpus.scores.items()
    ]
    top_terms = select_terms(df, "text", "label", many_labels=True)
    assert_rows(top_terms.select("category", "term", "a", "chi2"), expected)
