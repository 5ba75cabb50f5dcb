"""Ranking and cumulative aggregates that avoid moving a whole table or group to one partition."""

import json
import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from termsieve.sources.scratch import materialize

Order = Sequence[Column | str]

_SALT_BUCKETS = 1024
_IDS_PER_PARTITION = 2**33


def top_k(
    df: DataFrame, group_by: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group by a total ``order``, ranked from 1 in ``rank_col``.

    Spark's window group limit keeps only ``k`` rows per group and task before the shuffle, but only
    if ``k`` is within a configured threshold. For larger ``k``, salted groups are pruned first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def limit_per_group(
        candidates: DataFrame, keys: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, [*group_by, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))]
        )
    return limit_per_group(df, group_by).withColumn(
        rank_col, expr(f"bigint({rank_col})")
    )


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort, adding ``_slice`` (partition ID) and ``_serial`` (index within it).

    The result is materialized because range bounds are sampled and would differ on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = f"monotonically_increasing_id() % {_IDS_PER_PARTITION} AS _serial"
    return materialize(
        sorted_df.selectExpr("*", "spark_partition_id() AS _slice", row_index)
    )


def _partition_prefix_aggregate(
    df: DataFrame, aggregate: Column, combine: Callable, start: float
) -> Column:
    """Return a column that combines ``start`` with the ``aggregate`` of each preceding partition.

    Only one value per shuffle partition is collected to the driver and embedded in the plan.
    """
    by_partition = df.groupBy("_slice").agg(aggregate)
    partials = sorted(by_partition.collect())
    prefixes = [None] * (partials[-1][0] + 1 if partials else 0)
    for partition_id, value in partials:
        prefixes[partition_id], start = start, combine(start, value)
    lookup = from_json(
        lit(json.dumps(prefixes)), ArrayType(by_partition.schema[1].dataType)
    )
    return lookup[col("_slice")]


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in ``order`` using a materialized distributed sort."""
    sorted_df = _range_partition(df, order)
    row_number = _partition_prefix_aggregate(
        sorted_df, count("*"), operator.add, start
    ) + col("_serial")
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def global_top_k(df: DataFrame, order: Order, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows overall by a total ``order``, ranked from 1 in ``rank_col``.

    Each task keeps its local top ``k``, so only those rows are moved to one partition for ranking.
    """
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).withColumn(rank_col, row_number)


def _cumulative_in_partition(aggregate: Column) -> Column:
    window = Window.partitionBy("_slice").orderBy("_serial")
    return aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_total(
    df: DataFrame, order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` in ``order``, including the current row."""
    sorted_df = _range_partition(df, order)
    sum_expr = F.sum(value_col)
    prefix_sum = _partition_prefix_aggregate(sorted_df, sum_expr, operator.add, 0)
    return sorted_df.select(
        *df.columns, (prefix_sum + _cumulative_in_partition(sum_expr)).alias(output_col)
    )


def running_minimum(
    df: DataFrame, order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative minimum of ``value_col`` (a double) in ``order``, including the current row."""
    sorted_df = _range_partition(df, order)
    min_expr = F.min(value_col)
    prefix_min = _partition_prefix_aggregate(sorted_df, min_expr, min, math.inf)
    return sorted_df.select(
        *df.columns,
        least(prefix_min, _cumulative_in_partition(min_expr)).alias(output_col),
    )
