"""Compute the Gram matrix ``X^T X`` (pairwise column dot products) of a tall, sparse matrix.

Python workers sum the products in small chunks and keep no running totals. Spark, which can spill
to disk, combines the chunks within each task. Only matrix cells are shuffled, not the pairs of
entries within each row.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCTS_PER_PORTION = 1 << 17

_CELLS = "i bigint, j bigint, together bigint"


def _slices(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``capacity`` entries, plus up to one extra row."""
    for batch in batches:
        sizes = batch["columns"].value_lengths().to_numpy()
        starts = np.flatnonzero(
            np.diff((sizes.cumsum() - sizes) // capacity, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _diagonals(batch: pa.RecordBatch, block: int | None) -> Iterator[pa.Table]:
    """Yield the products of entries in the same row, one table per offset 0, 1, 2, ..."""
    columns = batch["columns"].flatten().to_numpy().astype(np.int64)
    row_indices = np.repeat(
        np.arange(len(batch)), batch["columns"].value_lengths().to_numpy()
    )
    copies = batch["copies"].to_numpy()[row_indices]
    values = (
        batch["values"].flatten().to_numpy() if "values" in batch.schema.names else None
    )

    is_run_end = np.diff(row_indices, append=-1) != 0
    if block:
        is_run_end |= np.diff(columns // block, append=-1) != 0
    left = right = np.arange(len(columns))
    while len(left):
        cells = {"i": columns[left], "j": columns[right], "together": copies[left]}
        if values is not None:
            cells["dot"] = copies[left] * values[left] * values[right]
        yield pa.table(cells)
        has_next = ~is_run_end[right]
        left, right = left[has_next], right[has_next] + 1


def _add_up(tables: list[pa.Table]) -> pa.Table:
    cells = pa.concat_tables(tables)
    measures = cells.column_names[2:]
    sums = cells.group_by(["i", "j"], use_threads=False).aggregate(
        [(m, "sum") for m in measures]
    )
    return sums.rename_columns({f"{m}_sum": m for m in measures}).select(
        cells.column_names
    )


def _partial_gram_matrix(
    batches: Iterator[pa.RecordBatch], block: int | None, capacity: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in _slices(batches, capacity):
        for diagonal in _diagonals(batch, block):
            buffer.append(diagonal)
            n_buffered += len(diagonal)
            if n_buffered >= capacity:
                yield from _add_up(buffer).to_batches()
                buffer, n_buffered = [], 0
    if buffer:
        yield from _add_up(buffer).to_batches()


def gram_matrix(
    rows: DataFrame, block: int | None = None, capacity: int = PRODUCTS_PER_PORTION
) -> DataFrame:
    """Return the non-empty Gram matrix cells ``(i, j, together[, dot])`` with ``i <= j``.

    Each input row has its column indices in ``columns``, sorted ascending, and its multiplicity in
    ``copies``. ``together`` counts the rows with entries in both columns. If the input also has
    ``values``, ``dot`` is the sum of their products. If ``block`` is set, only diagonal blocks of
    that width are computed. Workers flush their buffer once it reaches ``capacity`` products.
    """
    has_values = "values" in rows.columns
    cells = rows.select("columns", "copies", *["values"] * has_values).mapInArrow(
        partial(_partial_gram_matrix, block=block, capacity=capacity),
        f"{_CELLS}, dot double" if has_values else _CELLS,
    )
    return cells.groupBy("i", "j").agg(
        *(F.sum(name).alias(name) for name in cells.columns[2:])
    )
