"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from termsieve.sources.files import hadoop_path

_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply defaults to unset session configs for queries and streams started in the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termsieve-"))
    return sc.getCheckpointDir()


@cache
def _create_app_folder(spark: SparkSession, parent: str) -> str:
    """Create an application-specific folder that is deleted on exit."""
    folder = f"{parent}/termsieve-{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(spark, folder)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_create_app_folder(spark, get_checkpoint_folder(spark))}/{name}-{uuid.uuid4().hex}"


def store(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to a new Parquet folder and read it back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to scratch storage, truncating its lineage and tolerating executor loss.

    This also gives Spark accurate size statistics, so joins need no hint: the table is broadcast
    if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise.
    Upstream shuffle files are cleaned up immediately.
    """
    path = scratch_path(table.sparkSession, "table")
    with session_defaults(table.sparkSession, _FREE_SHUFFLES):
        materialized = store(table, path)
    _materialized_paths[materialized] = path
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete tables created by :func:`materialize`, ignoring any other DataFrames.

    The tables must no longer be in use.
    """
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, fs_path = hadoop_path(table.sparkSession, path)
            fs.delete(fs_path, True)


def supersede(old: DataFrame, new: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous one."""
    materialized = materialize(new)
    release(old)
    return materialized
