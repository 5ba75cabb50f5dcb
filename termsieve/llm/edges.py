"""Scored adjacency lists of bounded length, for neighbour graphs and search beams."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, get, lit, pmod, size

from termsieve.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    places,
    run_starts,
)
from termsieve.llm.words import mix

LISTS = "node bigint, others array<bigint>, scores array<double>, fresh array<boolean>"
FOLD_EDGES = 1 << 19


class Edges(NamedTuple):
    """An edge is ``fresh`` until it has been followed."""

    node: np.ndarray
    other: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, lists: pa.RecordBatch | pa.Table) -> Self:
        """The edges in rows of ``LISTS``."""
        bounds, other = from_list_array(lists["others"])
        node = np.repeat(lists["node"].to_numpy(), np.diff(bounds))
        return cls(
            node,
            other,
            from_list_array(lists["scores"])[1],
            from_list_array(lists["fresh"])[1],
        )

    @classmethod
    def found(cls, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Self:
        """Fresh edges from pieces ``(node, other, score)``."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        node, other, score = map(np.concatenate, zip(none, *parts))
        return cls(node, other, score, np.ones(len(node), bool))

    def best(self, k: int) -> Self:
        """Each node's ``k`` best distinct edges, best first. One that was followed stays so."""
        pair = mix(self.node.view(np.uint64)) + self.other.view(np.uint64) << 1
        order = (pair | self.fresh).argsort()
        once = order[run_starts(pair[order])]
        by_score = once[(-self.score[once]).argsort()]
        _, group, sizes = np.unique(
            self.node[by_score], return_inverse=True, return_counts=True
        )
        by_node = np.sort(group << 32 | np.arange(len(group))) & 0xFFFFFFFF
        kept = by_score[by_node[places(sizes_to_offsets(sizes)) < k]]
        return self._make(column[kept] for column in self)

    def lists(self) -> pa.RecordBatch:
        """Rows of ``LISTS``, one for each run of edges from the same node."""
        firsts = run_starts(self.node)
        columns = (
            to_list_array(np.append(firsts, len(self.node)), column)
            for column in self[1:]
        )
        return pa.record_batch(
            [self.node[firsts], *columns], ["node", "others", "scores", "fresh"]
        )


def node_block_id(node: str, blocks: int) -> Column:
    """The block of a node. Nodes are named by hashes, so blocks are even."""
    return pmod(node, lit(blocks)).alias("block")


def bar(k: int) -> Column:
    """The score that an edge must beat to enter a list of ``k``."""
    return coalesce(get("scores", k - 1), lit(-np.inf)).alias("bar")


def mark_visited(lists: DataFrame) -> DataFrame:
    """The lists with no edge fresh any more."""
    return lists.withColumn("fresh", array_repeat(lit(False), size("others")))


def reverse_edges(lists: DataFrame, k: int) -> DataFrame:
    """The reversed edges, cut to the best ``k`` per node within each batch."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in map(Edges.of, batches):
            yield edges._replace(node=edges.other, other=edges.node).best(k).lists()

    return lists.mapInArrow(turn, LISTS)


def merge(lists: DataFrame, k: int, blocks: int) -> DataFrame:
    """One list of the best ``k`` edges per node. A hub's rows are folded in as they stream by."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new_edges = [], 0
        for batch in batches:
            held.append(batch.drop_columns("block"))
            new_edges += len(batch["others"].flatten())
            if new_edges > FOLD_EDGES:
                held, new_edges = [best_of(held)], 0
        yield best_of(held)

    def best_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return Edges(*map(np.concatenate, zip(*map(Edges.of, batches)))).best(k).lists()

    return (
        lists.select("*", node_block_id("node", blocks))
        .groupBy("block")
        .applyInArrow(fold, LISTS)
    )
