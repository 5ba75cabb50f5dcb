"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from termsieve.llm import jaccard
from termsieve.sources import scratch
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, assert_columns_preserved, documents, words


def _shingles(text, n=5):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n, 0) + 1)} - {()}


def _expected_similar_pairs(shingle_sets, threshold_pct):
    for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2):
        if x and 100 * len(x & y) >= threshold_pct * len(x | y):
            yield a, b, len(x & y) / len(x | y)


def _expected_clusters(rows):
    shingle_sets = {doc_id: _shingles(text) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in _expected_similar_pairs(shingle_sets, 75):
        low, high = sorted((root[a], root[b]))
        root = {doc_id: low if old == high else old for doc_id, old in root.items()}
    return [(doc_id, len(shingle_sets[doc_id]), root[doc_id]) for doc_id, _ in rows]


def _make_near_duplicates(seed):
    """Build edit chains near the similarity threshold, with shared boilerplate and shuffled IDs."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b", "A\tb", "a b c d e", "É", "é"]
    boilerplate = words(rng, 12)
    for _ in range(14):
        variants = [boilerplate * rng.randint(0, 1) + words(rng, rng.randint(4, 90))]
        for _ in range(12):
            tokens = rng.choice(variants)
            pos = rng.randrange(len(tokens) + 1)
            inserted = words(rng, rng.randint(0, 2))
            suffix = tokens[pos + rng.randint(0, 3) :]
            variants.append(tokens[:pos] + inserted + suffix)
        texts += map(" ".join, variants)
    at_threshold = words(rng, 12)
    long_doc = words(rng, 30_000)
    texts += map(" ".join, [at_threshold, at_threshold[:10], long_doc, long_doc[7000:]])
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.usefixtures("as_if_large")
def test_clusters_are_connected_components_of_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SLICE_ROWS", 3)
    rows = _make_near_duplicates(1)
    rows += rows[20:23]
    result = jaccard.cluster_near_duplicates(
        documents(spark, [*rows, (None, "a b"), (None, None)])
    )
    assert_rows(result, [*_expected_clusters(rows), (None, 1, None), (None, 0, None)])


def test_clusters_sample_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert_rows(
        jaccard.cluster_near_duplicates(docs),
        _expected_clusters(docs.select("doc_id", "text").collect()),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = _make_near_duplicates(2)
    pairs, members = jaccard.find_similar_pairs(
        documents(spark, rows), threshold=0.6, n=3, orders=4
    )
    sets = {doc_id: frozenset(_shingles(text, 3)) for doc_id, text in rows}
    canonical = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    assert_rows(
        members,
        [(doc_id, len(s), canonical.get(s, doc_id)) for doc_id, s in sets.items()],
    )
    assert_rows(
        pairs,
        _expected_similar_pairs({doc_id: s for s, doc_id in canonical.items()}, 60),
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    verify = jaccard._PrefixIndex._verify
    text = " ".join(words(rng, 60))
    rows = [(doc_id, f"{text} {doc_id}") for doc_id in range(1500)] + [
        (-1, None),
        (None, text),
    ]

    def verify_spy(index, pairs):
        candidate_counts.append(pairs.select("a", "b").distinct().count())
        return verify(index, pairs)

    monkeypatch.setattr(jaccard._PrefixIndex, "_verify", verify_spy)
    docs = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert_rows(deduplicated_df.select("doc_id"), [(0,), (-1,), (None,)])
    assert_columns_preserved(deduplicated_df, docs)
    assert sum(candidate_counts) <= len(rows)


def test_heavily_duplicated_row_is_spread_across_blocks_and_paired_once(
    spark, monkeypatch
):
    text = " ".join(words(random.Random(4), 60))
    shingle_sets = jaccard.shingle_sets
    rows = [(7, text)] * 3000 + [(None, text)] * 3000 + [(9, f"{text} more")]

    def shingle_with_size_limit(block, n):
        if len(block) > 2000:
            raise MemoryError(f"{len(block)} rows in one block")
        return shingle_sets(block, n)

    monkeypatch.setattr(jaccard, "shingle_sets", shingle_with_size_limit)
    pairs, members = jaccard.find_similar_pairs(documents(spark, rows))
    assert_rows(pairs, [(7, 9, 56 / 57)])
    assert_rows(members, [(doc_id, 56 + (doc_id == 9), doc_id) for doc_id, _ in rows])


def test_token_joins_include_slice_in_join_key(spark, as_if_large, monkeypatch):
    join_keys, store = [], scratch.store

    def store_spy(df, path):
        plan = df._jdf.queryExecution().executedPlan().toString()
        join_keys.extend(re.findall(r"Join \[([^]]*token[^]]*)\]", plan))
        return store(df, path)

    monkeypatch.setattr(scratch, "store", store_spy)
    jaccard.find_similar_pairs(documents(spark, [(1, "a b c d e f")]))
    assert join_keys and all("slice" in columns for columns in join_keys)


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []
