"""Incremental term selection over a stream of review edits and deletions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termsieve.operators.counting import counts_from_table
from termsieve.operators.selection import DEFAULT_TOP_K, select
from termsieve.sources.scratch import store
from termsieve.stores.reviews import CountedReviewStore, apply_deltas
from termsieve.streaming.batches import build_stream_writer

BATCHES_PER_COMPACTION = 100


class SelectionStore(CountedReviewStore):
    """A :class:`CountedReviewStore` that also refreshes the term lists when the counts change.

    Each version stores the corpus and category sizes as ``totals``, so a refresh scans the count
    table only once, for the term counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stopwords: DataFrame | None = None,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, path, stopwords)
        self.k = k

    def lists(self) -> DataFrame:
        """Return the current term list for each category."""
        return self.versions.read("lists")

    def _on_counts(
        self, counts: DataFrame, folder: str, deltas: DataFrame | None = None
    ) -> None:
        totals = counts
        if deltas is not None and self.versions.has(self.versions.latest(), "totals"):
            totals = apply_deltas(self.versions.read("totals"), deltas)
        totals = store(totals.filter("kind != 't'"), f"{folder}/totals")
        select(counts_from_table(counts, totals), self.k).write.parquet(
            f"{folder}/lists"
        )


def start_applying_edits(
    edits: DataFrame, selection_store: SelectionStore, interval: str | None = None
) -> StreamingQuery:
    """Apply a stream of edits to an initialized store.

    An edit only applies if it is newer than the review's current state, so replayed batches,
    duplicates and late edits need no special handling. The store is compacted periodically to
    bound the change history that each batch scans.
    """

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        selection_store.apply(batch)
        if len(selection_store.versions.since_last("states")) > BATCHES_PER_COMPACTION:
            selection_store.compact()

    return (
        build_stream_writer(edits, selection_store.versions.root, interval)
        .foreachBatch(apply_batch)
        .start()
    )
