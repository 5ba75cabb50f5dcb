"""A persistent review table that supports edits and optionally maintains document counts."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from termsieve.operators import edits as editing
from termsieve.operators.counting import count_table, merge_counts
from termsieve.sources.scratch import store
from termsieve.sources.versions import VersionedStore

MAX_BROADCAST_IDS = 1_000_000
REVIEWS_PER_BUCKET = 250_000
MAX_BUCKETS = 100_000


def _bucket(n_buckets: int) -> Column:
    return pmod(xxhash64(col("review_id").cast("bigint")), lit(n_buckets)).alias(
        "bucket"
    )


def apply_deltas(counts: DataFrame, *deltas: DataFrame) -> DataFrame:
    """Add all ``deltas`` to a count table in one shuffle, dropping keys whose count reaches 0."""
    return merge_counts(counts, *deltas).filter("doc_count != 0") if deltas else counts


class _NoChangesError(Exception):
    """Raised to abort the commit when a batch of edits changes nothing."""


class ReviewStore:
    """A merge-on-read review table: a ``states`` snapshot plus ``changes`` from later versions.

    The snapshot is hash-partitioned into buckets by review ID. A batch of edits reads only the
    affected buckets and writes only the changed reviews, which readers merge with the snapshot.
    :meth:`compact` writes a new snapshot, after which older versions are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedStore(spark, path)

    def start(self, reviews: DataFrame) -> None:
        """Write the initial snapshot of ``reviews``. No-op if the store is already initialized."""
        if not self.versions.numbers():
            with self.versions.publish(0) as folder:
                self._write_states(
                    editing.build_initial_states(reviews), reviews.count(), folder
                )
                self._on_start(self._read_states(folder), folder)

    def apply(self, edit_batch: DataFrame) -> int:
        """Merge a batch of edits and return the number of reviews changed.

        Edits may be duplicated or out of order, both within and across batches.
        """
        with suppress(_NoChangesError), self.versions.publish(
            self.versions.latest() + 1
        ) as folder:
            edits = store(editing.get_latest_edits(edit_batch), f"{folder}/edits")
            changes = editing.compute_state_changes(
                edits, self._states_of(edits.select("review_id"))
            )
            changes = store(changes, f"{folder}/changes")
            n_changed = changes.count()
            if not n_changed:
                raise _NoChangesError
            self._on_changes(changes, folder)
        return n_changed

    def compact(self) -> None:
        """Write a snapshot of every review's current state as a new version."""
        with self.versions.publish(self.versions.latest() + 1) as folder:
            states = self._states()
            self._write_states(states, states.count(), folder)
            self._on_compact(folder)

    def reviews(self) -> DataFrame:
        """Return the active reviews as ``(review_id, category, review_text, origin)``."""
        return editing.get_active_reviews(self._states())

    def _write_states(self, states: DataFrame, n_reviews: int, folder: str) -> None:
        n_buckets = min(n_reviews // REVIEWS_PER_BUCKET + 1, MAX_BUCKETS)
        self.versions.spark.sql(f"SELECT {n_buckets} AS buckets").write.parquet(
            f"{folder}/layout"
        )
        bucketed_states = states.select("*", _bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_states.write.partitionBy("bucket").parquet(f"{folder}/states")

    def _read_states(self, folder: str, buckets: list[int] | None = None) -> DataFrame:
        """Read a version's review states, optionally pruned to the given ``buckets``."""
        spark = self.versions.spark
        states = spark.read.schema(f"{editing.STATE_SCHEMA}, bucket bigint").parquet(
            f"{folder}/states"
        )
        if buckets is not None:
            states = states.filter(col("bucket").isin(buckets))
        return states.drop("bucket")

    def _read_changes(self, delta_versions: list[int]) -> DataFrame:
        return self.versions.read_all("changes", delta_versions).drop("replaced")

    def _states(self) -> DataFrame:
        base_version, *delta_versions = self.versions.since_last("states")
        states = self._read_states(self.versions.folder(base_version))
        if not delta_versions:
            return states
        changes = self._read_changes(delta_versions)
        unchanged = states.join(changes.select("review_id"), "review_id", "left_anti")
        return unchanged.unionByName(editing.get_latest_per_review(changes))

    def _states_of(self, ids: DataFrame) -> DataFrame:
        """Look up the current states of ``ids`` in one pass over their buckets and the changes."""
        base_version, *delta_versions = self.versions.since_last("states")
        folder = self.versions.folder(base_version)
        layout = (
            self.versions.spark.read.schema("buckets int")
            .parquet(f"{folder}/layout")
            .first()
        )
        ids_per_bucket = dict(ids.groupBy(_bucket(layout.buckets)).count().collect())
        ids = (
            broadcast(ids) if sum(ids_per_bucket.values()) <= MAX_BROADCAST_IDS else ids
        )
        states = self._read_states(folder, list(ids_per_bucket))
        if not delta_versions:
            return states.join(ids, "review_id", "left_semi")
        history = states.unionByName(self._read_changes(delta_versions))
        return editing.get_latest_per_review(
            history.join(ids, "review_id", "left_semi")
        )

    def _on_start(self, states: DataFrame, folder: str) -> None:
        """Hook for subclasses to add tables to the initial version."""

    def _on_changes(self, changes: DataFrame, folder: str) -> None:
        """Hook for subclasses to add tables to the version created by a batch of edits."""

    def _on_compact(self, folder: str) -> None:
        """Hook for subclasses to write their tables to a compacted version."""


class CountedReviewStore(ReviewStore):
    """A review store that updates its count table in the same commit as the reviews.

    A batch of edits writes only its count ``deltas``. A given store must always be opened with
    the same stopwords.
    """

    def __init__(
        self, spark: SparkSession, path: str, stopwords: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self.stopwords = stopwords

    def counts(self) -> DataFrame:
        """Return the count table for the stored reviews."""
        return apply_deltas(*self._count_parts())

    def last_count_changes(self) -> DataFrame:
        """Return the keys changed by the last batch of edits that had an effect.

        Each row includes ``old_count``, ``new_count`` and ``delta``.
        """
        deltas = self.versions.read("deltas", self.versions.since_last("deltas")[0])
        return editing.count_changes(self.counts(), deltas)

    def _count_parts(self) -> list[DataFrame]:
        """Return the latest count snapshot, followed by any deltas from later versions."""
        base_version, *delta_versions = self.versions.since_last("counts")
        counts = self.versions.read("counts", base_version)
        return (
            [counts, self.versions.read_all("deltas", delta_versions)]
            if delta_versions
            else [counts]
        )

    def _on_start(self, states: DataFrame, folder: str) -> None:
        counts = count_table(editing.states_to_documents(states), self.stopwords)
        self._on_counts(store(counts, f"{folder}/counts"), folder)

    def _on_changes(self, changes: DataFrame, folder: str) -> None:
        deltas = store(
            editing.count_deltas(changes, self.stopwords), f"{folder}/deltas"
        )
        self._on_counts(apply_deltas(*self._count_parts(), deltas), folder, deltas)

    def _on_compact(self, folder: str) -> None:
        self._on_counts(store(self.counts(), f"{folder}/counts"), folder)

    def _on_counts(
        self, counts: DataFrame, folder: str, deltas: DataFrame | None = None
    ) -> None:
        """Hook for subclasses to derive tables from ``counts``, which already include ``deltas``."""
