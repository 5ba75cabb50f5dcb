"""Mergeable sketches of postings, with a size independent of the vocabulary.

Postings may include document markers, which are counted as documents and never as terms.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from termsieve.operators.documents import DOCUMENT_MARKER
from termsieve.sources.scratch import materialize, release

HLL_LOG_REGISTERS = 15
FIRST_CAPACITY = 98_304
MAX_CAPACITY = 1_000_000

_LANES = 1024
_REAL_TERM = f"nullif(term, '{DOCUMENT_MARKER}')"
_DOCUMENTS = f"count_if(term = '{DOCUMENT_MARKER}')"
# A frequent-items sketch with m slots overestimates by at most 3.5 / m of its total input count,
# and has a load factor of 0.75.
_OVERCOUNT = 3.5 * 0.75


def _with_merge_bucket(postings: DataFrame) -> DataFrame:
    """Add a ``lane`` bucket derived from the partition ID, so sketches can be merged in two stages.

    With a single stage, one task would have to merge a category's sketches from all other tasks.
    """
    return postings.withColumn("lane", spark_partition_id() % _LANES)


def vocabulary_sketches(postings: DataFrame) -> DataFrame:
    """Return ``(category, n_docs, sketch)`` with a 32 KB HyperLogLog (0.6% standard error)."""
    sketch = f"hll_sketch_agg({_REAL_TERM}, {HLL_LOG_REGISTERS}) AS sketch"
    return (
        _with_merge_bucket(postings)
        .groupBy("category", "lane")
        .agg(expr(f"{_DOCUMENTS} AS n_docs"), expr(sketch))
        .groupBy("category")
        .agg(expr("sum(n_docs) AS n_docs"), expr("hll_union_agg(sketch) AS sketch"))
    )


def estimate_vocabularies(sketches: DataFrame) -> DataFrame:
    """Estimate vocabulary size per category and overall (``''``), merging sketches across runs."""
    estimates = [
        expr("coalesce(sum(n_docs), 0L) AS n_docs"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_terms"),
    ]
    corpus_total = sketches.agg(*estimates).withColumn("category", lit(""))
    return sketches.groupBy("category").agg(*estimates).unionByName(corpus_total)


def _frequent_item_summaries(
    postings: DataFrame, capacity: int, n_shards: int
) -> DataFrame:
    sketch = f"approx_top_k_accumulate(term, {capacity}) FILTER (WHERE term != '{DOCUMENT_MARKER}')"
    items = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {capacity})"
    )
    summaries = materialize(
        _with_merge_bucket(postings)
        .groupBy("category", "lane", expr(f"pmod(hash(term), {n_shards}) AS shard"))
        .agg(
            *map(
                expr,
                [f"{_DOCUMENTS} AS docs", "count(*) AS seen", f"{sketch} AS sketch"],
            )
        )
        .groupBy("category", "shard")
        .agg(
            *map(expr, ["sum(docs) AS docs", "sum(seen) AS seen", f"{items} AS items"])
        )
    )
    return summaries.selectExpr("*", "sum(docs) OVER (PARTITION BY category) AS n_c")


def frequent_terms(
    postings: DataFrame,
    min_support: float,
    max_error: float,
    capacity: int = FIRST_CAPACITY,
) -> DataFrame:
    """Return ``(category, term, n_c, approx_docs)`` where ``approx_docs / n_c >= min_support``.

    Estimates never undercount, and overcount by at most ``max_error * n_c``. The required capacity
    depends on document length, so the bound is checked after each pass. If it is not met, the pass
    is retried with more counters, or with the terms sharded across several sketches.
    """
    n_shards = 1
    while True:
        summaries = _frequent_item_summaries(postings, capacity, n_shards)
        required_capacity = summaries.selectExpr(
            f"coalesce(max(least(seen, ceil({_OVERCOUNT}D * seen / ({max_error}D * n_c)))), 0L)"
        ).first()[0]
        if required_capacity <= capacity:
            break
        release(summaries)
        capacity = min(required_capacity, MAX_CAPACITY)
        n_shards *= math.ceil(required_capacity / capacity)
    return summaries.selectExpr(
        "category", "n_c", "inline(items) AS (term, approx_docs)"
    ).filter(expr("approx_docs / n_c") >= min_support)


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a ``(cell, docs)`` DataFrame.

    This lets it be built and merged with ordinary distributed sums. An estimate never undercounts,
    and overcounts by more than a fraction ``e`` of all postings with probability at most
    ``(e * width) ** -depth``.
    """

    width: int = 2**19
    depth: int = 3

    def _cells(self) -> Column:
        cells = (
            f"{row * self.width} + pmod(xxhash64({row}, term), {self.width})"
            for row in range(self.depth)
        )
        return expr(f"explode(array({', '.join(cells)}))").alias("cell")

    def summarize(self, postings: DataFrame, weight: str | None = None) -> DataFrame:
        """Build a sketch of at most ``width * depth`` rows, optionally weighted by ``weight``."""
        cells = postings.filter(col("term") != DOCUMENT_MARKER).select(
            "*", self._cells()
        )
        return cells.groupBy("cell").agg(
            (F.sum(weight) if weight else count("*")).alias("docs")
        )

    @staticmethod
    def merge(*sketches: DataFrame) -> DataFrame:
        """Merge sketches of the same width and depth by summing their cells."""
        return (
            reduce(DataFrame.union, sketches)
            .groupBy("cell")
            .agg(expr("sum(docs) AS docs"))
        )

    def estimate(self, sketch: DataFrame, terms: DataFrame) -> DataFrame:
        """Return ``(term, approx_docs)`` for each distinct ``term`` in ``terms``."""
        return (
            terms.select("term", self._cells())
            .join(sketch, "cell", "left")
            .groupBy("term")
            .agg(expr("min(coalesce(docs, 0L)) AS approx_docs"))
        )
