"""Term lists stored by calendar quarter, with support for overwriting individual quarters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from termsieve.sources.versions import VersionedStore

_COLUMNS = ["quarter_start", "category", "term", "term_rank", "chi2"]


class QuarterlyLists:
    """A ``lists`` snapshot from the last full run, plus per-quarter ``patches`` from later runs.

    Each quarter is read from the latest run that covered it. Unlike a partition overwrite, this
    also clears quarters whose lists have become empty, and readers never see a partial write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedStore(spark, path)

    def replace(self, term_lists: DataFrame, quarters: Sequence[date] = ()) -> None:
        """Overwrite the term lists for ``quarters``, or for all quarters if none are given."""
        term_lists = term_lists.select(*_COLUMNS)
        version = max(self.versions.numbers(), default=-1) + 1
        with self.versions.publish(version) as folder:
            if not quarters:
                term_lists.write.parquet(f"{folder}/lists")
                return
            if version == 0:
                term_lists.limit(0).write.parquet(f"{folder}/lists")
            patched_quarters = explode(lit(list(quarters))).alias("quarter_start")
            patched_quarters = self.versions.spark.range(1).select(patched_quarters)
            patched_quarters.withColumn("run", lit(version)).write.parquet(
                f"{folder}/quarters"
            )
            term_lists.withColumn("run", lit(version)).write.parquet(
                f"{folder}/patches"
            )

    def lists(self) -> DataFrame:
        """Return the current term lists as ``(quarter_start, category, term, term_rank, chi2)``."""
        base_version, *patch_versions = self.versions.since_last("lists")
        snapshot = self.versions.read("lists", base_version)
        if not patch_versions:
            return snapshot
        patched_quarters = self.versions.read_all("quarters", patch_versions)
        latest_runs = patched_quarters.groupBy("quarter_start").agg(
            expr("max(run) AS run")
        )
        patches = self.versions.read_all("patches", patch_versions).join(
            latest_runs, ["quarter_start", "run"]
        )
        return snapshot.join(latest_runs, "quarter_start", "left_anti").unionByName(
            patches.drop("run")
        )
