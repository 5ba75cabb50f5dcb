"""Detect licenses with MinHash LSH over sliding windows, using only built-in Spark expressions.

Words are lowercased runs of letters and digits, and a shingle is three consecutive words. Each
window of eight shingles (stride four) is hashed into LSH bands and joined to an index of all
template windows. Only candidate documents with a band collision are read again, to compute the
exact containment of the template within a single passage.
"""

import math
import random
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from termsieve.llm.batches import select_id_and_text
from termsieve.llm.license_templates import TEMPLATES
from termsieve.sources.scratch import materialize

SHINGLE, WINDOW, STRIDE = 3, 8, 4
MAX_BANDS_OF_TWO = 24
MAX_BROADCAST_ROWS = 2_000_000

# Given each shingle's positions (``places``), find the span covering all shingles with fewest gaps.
_TIGHTEST = """array_min(transform(
    transform(filter(hits, start -> start <= latest), start -> (start AS start,
        array_max(transform(places, own -> array_min(filter(own, at -> at >= start)))) AS stop)),
    s -> (s.stop - s.start - size(filter(hits, at -> at > s.start AND at <= s.stop)) AS gaps,
        s.stop - s.start AS span, s.start AS start)))"""


def min_window_similarity(n_shingles: int, containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between document and template windows.

    The bound holds at any template offset, assuming the template's shingles are distinct and at
    most a fraction ``1 - containment`` of them are substituted in place.
    """
    max_changed = math.floor((1 - containment) * n_shingles + 1e-9)
    overlap = min(n_shingles, WINDOW, (n_shingles + WINDOW - STRIDE + 1) // 2)
    disjoint_windows = max((n_shingles - STRIDE + 1) // WINDOW, 1)
    min_shared = max(overlap - max_changed // disjoint_windows, 1)
    return min_shared / (WINDOW + min(n_shingles, WINDOW) - min_shared)


def choose_lsh_params(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return ``(rows, bands)`` with a false negative rate at ``similarity`` within ``miss_rate``.

    Two-row bands are more selective, so they are preferred unless too many would be needed.
    """

    def num_bands(n_rows: int) -> int:
        return math.ceil(
            math.log(miss_rate) / math.log(max(1 - similarity**n_rows, miss_rate))
        )

    return (2, num_bands(2)) if num_bands(2) <= MAX_BANDS_OF_TWO else (1, num_bands(1))


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0).alias("words")


def _shingles(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the text into one ``(*keep_cols, at, shingle)`` row per shingle position."""
    max_start = size("words") - SHINGLE
    starts = explode(when(max_start >= 0, sequence(lit(0), max_start))).alias("at")
    shingle = array_join(F.slice("words", col("at") + 1, SHINGLE), " ").alias("shingle")
    return (
        df.select(*keep_cols, _words())
        .select("*", starts)
        .select(*keep_cols, "at", shingle)
    )


def _band_keys(
    df: DataFrame, stride: int, band_counts: Mapping[int, int], *keep_cols: str
) -> DataFrame:
    """Return ``(*keep_cols, band_rows, key)`` for each window and LSH band.

    ``band_counts`` maps rows per band to the number of bands. Each band row is the minimum of the
    window's shingle hashes under one odd multiplier. Windows and bands are exploded into rows so
    that the generated code reduces to two tight loops.
    """
    window_words = WINDOW + SHINGLE - 1
    max_start = greatest(size("words") - window_words + stride - 1, lit(0))
    starts = explode(sequence(lit(0), max_start, lit(stride))).alias("at")
    windows = df.select(*keep_cols, _words()).select("*", starts)
    hashes = [
        xxhash64(get("words", col("at") + i)).alias(f"w{i}")
        for i in range(window_words)
    ]
    windows = windows.select(
        *keep_cols, (size("words") - col("at")).alias("n_words"), *hashes
    )

    def hash_shingle(i: int) -> Column:
        hashed = shiftrightunsigned(
            xxhash64(*(f"w{i + j}" for j in range(SHINGLE))), 33
        )
        return (
            when(col("n_words") >= i + SHINGLE, hashed).otherwise(hash_shingle(0))
            if i
            else hashed
        )

    def minhash(multiplier: str) -> Column:
        products = (col(f"s{i}") * col(multiplier) for i in range(WINDOW))
        return least(*(product.bitwiseAND(0xFFFFFFFF) for product in products))

    # Use inline() because a plain projection would recompute the shingle hashes for every band.
    shingles = inline(
        array(struct(*(hash_shingle(i).alias(f"s{i}") for i in range(WINDOW))))
    )
    rng, band_exprs = random.Random(0), []
    for n_rows, n_bands in sorted(band_counts.items()):
        for _ in range(n_bands):
            multipliers = [rng.getrandbits(32) | 1 for _ in range(n_rows)]
            band_exprs.append(
                f"({n_rows} AS band_rows, {multipliers[0]}L AS a, {multipliers[-1]}L AS b)"
            )
    second_minhash = when(col("band_rows") == 2, minhash("b")).otherwise(0)
    return (
        windows.select(*keep_cols, shingles)
        .selectExpr("*", f"inline(array({', '.join(band_exprs)}))")
        .select(
            *keep_cols,
            "band_rows",
            xxhash64("a", minhash("a") + second_minhash).alias("key"),
        )
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint unless it exceeds ``MAX_BROADCAST_ROWS``."""
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def _find_best_passages(
    candidates: DataFrame, templates_df: DataFrame, containment: float
) -> DataFrame:
    """Find the passage with the most shingles of each template in ``(doc_id, templates, text)``.

    Passages are three times the template length and overlap by half. A match is the tightest span
    covering the matched shingles, extended over directly adjacent hits. This keeps it from
    extending into a neighbouring license that shares some of its phrases.
    """
    template_shingles = _shingles(templates_df, "template", "license", "n_shingles")
    sizes = template_shingles.groupBy("template").agg(
        count_distinct("shingle").alias("size")
    )
    template_shingles = _broadcast_if_small(
        template_shingles.drop("at").distinct().join(sizes, "template")
    )
    passage_idx = expr("at DIV ceil(1.5 * n_shingles)")
    passage_keys = "doc_id", "template", "license", "size", "passage"
    passages = (
        _shingles(candidates, "doc_id", "templates")
        .join(template_shingles, "shingle")
        .filter("array_contains(templates, template)")
        .withColumn("passage", explode(array(passage_idx - 1, passage_idx)))
        .groupBy(*passage_keys, "shingle")
        .agg(collect_set("at").alias("places"))
        .groupBy(*passage_keys)
        .agg(count("*").alias("found"), collect_list("places").alias("places"))
        .filter(col("found") / col("size") >= containment)
        .withColumn("hits", sort_array(flatten("places")))
        .withColumn("latest", array_min(transform("places", array_max)))
        .withColumn("core", expr(_TIGHTEST))
    )
    return passages.groupBy("doc_id", "template").agg(
        expr(
            f"""max((2 * found - size AS score, found / size AS containment, -core.gaps AS density,
                -core.start AS earliness,
                aggregate(reverse(hits), core.start, (edge, at) -> if(at = edge - 1, at, edge))
                    AS first_word,
                aggregate(hits, core.start + core.span, (edge, at) -> if(at = edge + 1, at, edge))
                    + {SHINGLE} AS end_word,
                license)) AS match"""
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = 0.8,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Return ``(doc_id, license, containment, first_word, end_word)`` per document and license.

    A template matches if one passage contains at least a fraction ``containment`` of its distinct
    shingles. LSH parameters are chosen from the template length so that the false negative rate at
    that threshold is at most ``miss_rate``. Overlapping matches, such as two versions of a license,
    are ranked by matched minus missing shingles, so a full text with a different copyright holder
    outranks its own excerpts. Ties are broken by containment, and exact ties are all kept. Word
    offsets are zero-based, and ``end_word`` is exclusive.

    Rows with a null id or with null, empty or too-short text produce no matches. Duplicate ids
    are reported once. Empty input returns no rows.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    notices = [(name, text) for name, texts in templates.items() for text in texts]
    template_rows = [
        (template_id, *notice) for template_id, notice in enumerate(notices)
    ]
    entries = array(*(struct(*map(lit, entry)) for entry in template_rows))
    entries = entries.cast(
        "array<struct<template: int, license: string, text: string>>"
    )
    templates_df = spark.range(1, numPartitions=1).select(inline(entries))
    templates_df = templates_df.withColumn("n_shingles", size(_words()) - SHINGLE + 1)
    lengths = [row.n_shingles for row in templates_df.collect()]
    if min(lengths, default=0) < 1:
        raise ValueError(f"templates are needed, each of at least {SHINGLE} words")
    lsh_params = [
        choose_lsh_params(min_window_similarity(n, containment), miss_rate)
        for n in lengths
    ]
    band_counts = dict(sorted(lsh_params))

    rows_per_band = lit([n_rows for n_rows, _ in lsh_params])[col("template")]
    index = _band_keys(templates_df, 1, band_counts, "template").filter(
        col("band_rows") == rows_per_band
    )
    index = _broadcast_if_small(index.select("key", "template").distinct())
    collisions = _band_keys(docs, STRIDE, band_counts, "doc_id").join(index, "key")
    candidates = collisions.groupBy("doc_id").agg(
        collect_set("template").alias("templates")
    )
    return (
        _find_best_passages(
            docs.join(materialize(candidates), "doc_id"), templates_df, containment
        )
        .groupBy("doc_id")
        .agg(collect_list("match").alias("matches"))
        .selectExpr(
            "doc_id",
            """explode(filter(matches, m -> NOT exists(matches, rival ->
                rival.first_word < m.end_word AND m.first_word < rival.end_word
                AND (rival.score, rival.containment) > (m.score, m.containment)))) AS match""",
        )
        .groupBy("doc_id", "match.license")
        .agg(F.max("match").alias("match"))
        .select(
            "doc_id",
            "license",
            "match.containment",
            "match.first_word",
            "match.end_word",
        )
    )
