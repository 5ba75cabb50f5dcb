"""Apply a table with one row of weights per dictionary term to materialized sparse vectors.

Cluster centroids and topics are such tables, ``(term_index, row)``. A table within the size limit
is broadcast, and a larger one is joined to the vectors; the arithmetic is the same either way.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from termsieve.sources.scratch import materialize

MAX_BROADCAST_WEIGHTS = 8_000_000
ROWS_PER_STEP = 1000


class Entries(NamedTuple):
    """The entries of a batch of non-empty vectors; ``rows`` holds each entry's term table row."""

    vectors: pa.RecordBatch
    owner: np.ndarray
    values: np.ndarray
    rows: np.ndarray

    def sum_per_vector(self, per_entry: np.ndarray) -> np.ndarray:
        """Sum an array with one row per entry into one row per vector."""
        return np.add.reduceat(
            per_entry, np.flatnonzero(np.diff(self.owner, prepend=-1))
        )


def random_rows(vectors: DataFrame, size: int, width: int, seed: int) -> DataFrame:
    """Generate a term table of deterministic pseudorandom values from -1 to 1."""
    row_expr = f"transform(sequence(1, {width}), j -> xxhash64(id, j, {seed}) / pow(2, 63)) AS row"
    return vectors.sparkSession.range(size).selectExpr("id AS term_index", row_expr)


def _join_term_rows(vectors: DataFrame, table: DataFrame) -> DataFrame:
    entries = vectors.selectExpr("review_id", "explode(indexes) AS term_index")
    rows_expr = expr(
        "flatten(sort_array(collect_list(struct(term_index, row))).row) AS rows"
    )
    rows_by_review = (
        entries.join(table, "term_index").groupBy("review_id").agg(rows_expr)
    )
    return vectors.join(rows_by_review, "review_id")


def map_entries(
    vectors: DataFrame,
    table: DataFrame,
    weights: int,
    compute: Callable[[Entries], pa.RecordBatch],
    columns: str,
) -> DataFrame:
    """Apply ``compute`` to batches of ``vectors (review_id, indexes, values)`` and their term rows.

    ``weights`` is the number of values in the table, which must have a row for every index.
    """
    broadcast_matrix = None
    if weights <= MAX_BROADCAST_WEIGHTS:
        rows = table.select("term_index", "row").toArrow().sort_by("term_index")["row"]
        matrix = rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        broadcast_matrix = vectors.sparkSession.sparkContext.broadcast(matrix)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), ROWS_PER_STEP):
                chunk = batch.slice(offset, ROWS_PER_STEP)
                indexes, values = (
                    chunk[key].flatten().to_numpy() for key in ("indexes", "values")
                )
                rows = (
                    broadcast_matrix.value[indexes]
                    if broadcast_matrix
                    else chunk["rows"].flatten().to_numpy()
                )
                vector_idx = np.repeat(
                    np.arange(len(chunk)), chunk["indexes"].value_lengths().to_numpy()
                )
                yield compute(
                    Entries(chunk, vector_idx, values, rows.reshape(len(indexes), -1))
                )

    return (
        vectors if broadcast_matrix else _join_term_rows(vectors, table)
    ).mapInArrow(map_batches, columns)


def sum_row_arrays(width: int) -> Column:
    """Return an aggregate expression that sums the ``row`` arrays element-wise."""
    return expr(f"array({', '.join(f'sum(row[{j}])' for j in range(width))}) AS row")


def sum_per_term(
    vectors: DataFrame,
    table: DataFrame,
    weights: int,
    width: int,
    compute: Callable[[Entries], tuple[np.ndarray, np.ndarray]],
) -> tuple[DataFrame, np.ndarray]:
    """Aggregate the output of ``compute``, a row per entry and a few rows of totals, in one pass.

    Returns a materialized table of the sums per term, and the summed totals. The table also holds
    the totals, under negative indexes.
    """

    def compute_partial_sums(entries: Entries) -> pa.RecordBatch:
        per_entry, totals = compute(entries)
        indexes = entries.vectors["indexes"].flatten().to_numpy()
        order = indexes.argsort()
        terms, offsets = np.unique(indexes[order], return_index=True)
        sums = np.vstack([totals, np.add.reduceat(per_entry[order], offsets)])
        rows = pa.ListArray.from_arrays(np.arange(len(sums) + 1) * width, sums.ravel())
        return pa.record_batch(
            {"term_index": np.r_[-len(totals) : 0, terms], "row": rows}
        )

    sums = map_entries(
        vectors,
        table,
        weights,
        compute_partial_sums,
        "term_index long, row array<double>",
    )
    sums = materialize(sums.groupBy("term_index").agg(sum_row_arrays(width)))
    return sums, np.array(
        [row for _, row in sorted(sums.filter("term_index < 0").collect())]
    )
