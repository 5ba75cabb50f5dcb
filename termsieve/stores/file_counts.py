"""A persistent count table that ingests each review file exactly once."""

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.counting import COUNT_KEY, count_table, merge_counts
from termsieve.sources.review_files import parse_reviews
from termsieve.sources.scratch import materialize
from termsieve.sources.versions import VersionedStore


class FileCountStore:
    """A versioned store of ``counts`` and the names of all processed ``files``.

    Both tables are committed atomically, so an interruption never loses or double-counts a file.
    Only the latest version is read.
    """

    def __init__(
        self, spark: SparkSession, path: str, stopwords: DataFrame | None = None
    ):
        self.versions = VersionedStore(spark, path)
        self.stopwords = stopwords

    def start(self, counts: DataFrame | None = None) -> None:
        """Initialize the store, optionally seeded with ``counts``. No-op if already initialized."""
        if self.versions.numbers():
            return
        empty_df = self.versions.spark.range(0)
        if counts is None:
            counts = empty_df.selectExpr(
                *(f"'' AS {name}" for name in COUNT_KEY), "id AS doc_count"
            )
        with self.versions.publish(0) as folder:
            counts = counts.selectExpr(*COUNT_KEY, "doc_count", "0L AS added")
            counts.write.parquet(f"{folder}/counts")
            empty_df.selectExpr("'' AS source_file").write.parquet(f"{folder}/files")

    def absorb(self, lines: DataFrame) -> int:
        """Merge in the counts of unprocessed files and return the number of new files.

        ``lines`` is a batch of ``(source_file, line)`` rows and must contain complete files.
        """
        version = self.versions.latest()
        processed_files = self.versions.read("files", version)
        input_files = lines.select("source_file").distinct()
        new_files = materialize(
            input_files.join(processed_files, "source_file", "left_anti")
        )
        n_new_files = new_files.count()
        if n_new_files:
            documents = parse_reviews(lines.join(new_files, "source_file", "left_semi"))
            deltas = count_table(documents, self.stopwords).selectExpr(
                "*", "doc_count AS added"
            )
            with self.versions.publish(version + 1) as folder:
                counts = merge_counts(self.versions.read("counts", version), deltas)
                counts.write.parquet(f"{folder}/counts")
                processed_files.union(new_files).hint("rebalance").write.parquet(
                    f"{folder}/files"
                )
        return n_new_files

    def counts(self) -> DataFrame:
        """Return the count table; ``added`` is the part of ``doc_count`` from ingested files."""
        return self.versions.read("counts")

    def files(self) -> DataFrame:
        """Return the processed files as ``(source_file)`` rows."""
        return self.versions.read("files")
