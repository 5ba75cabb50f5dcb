"""Arrow helpers for passing text to NumPy in size-bounded chunks and returning arrays to Spark."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
ROW_BYTES = 128


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """``(doc_id bigint, text string)``. No other column gets further, so none can clash."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``size`` bytes of ``column``, plus up to one extra row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        starts = run_starts((np.cumsum(sizes) - sizes) // size)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema_ddl: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk; it must return one array per column in ``schema_ddl``."""
    schema = arrow_schema(schema_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column, size):
            yield pa.record_batch(func(chunk), schema=schema)

    return df.mapInArrow(map_partition, schema_ddl)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per group of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of Arrow lists, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return sizes_to_offsets(sizes), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def sum_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], vector_size: int
) -> np.ndarray:
    """Apply ``func`` to each chunk and sum the resulting vectors of length ``vector_size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vector_size)
        for chunk in iter_chunks(batches):
            total += func(chunk)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), vector_size)
