"""Versioned state storage with atomic commits."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termsieve.sources.files import exists, list_names, new_folder

_PREFIX = "version-"


@dataclass(frozen=True)
class VersionedStore:
    """A store of plain Parquet tables, organized into ``version-<number>`` folders.

    Each version is committed atomically and is immutable. If two writers publish the same
    version, the second fails.
    """

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = list_names(self.spark, self.root)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def latest(self) -> int:
        """Return the latest committed version number."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.root} yet")
        return versions[-1]

    def since_last(self, table: str) -> list[int]:
        """Return the latest version containing ``table``, followed by all later versions."""
        versions = self.numbers()
        for index in reversed(range(len(versions))):
            if self.has(versions[index], table):
                return versions[index:]
        raise FileNotFoundError(f"no {table} have been stored in {self.root} yet")

    def folder(self, version: int) -> str:
        """Return the path of a version's folder."""
        return f"{self.root}/{_PREFIX}{version:08d}"

    def has(self, version: int, table: str = "") -> bool:
        """Return whether a version, or the given table within it, exists."""
        return exists(self.spark, f"{self.folder(version)}/{table}")

    def publish(self, version: int) -> AbstractContextManager[str]:
        """Yield a staging folder for a version's tables and commit it if the block succeeds."""
        return new_folder(self.spark, self.folder(version))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table from the given version, defaulting to the latest."""
        return self.read_all(table, [self.latest() if version is None else version])

    def read_all(self, table: str, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the union of a table across the given versions, defaulting to all."""
        versions = versions or self.numbers() or [self.latest()]
        return self.spark.read.parquet(
            *(f"{self.folder(version)}/{table}" for version in versions)
        )
