"""Atomic writes and path utilities for Hadoop-compatible file systems.

Output is written to a hidden staging directory and renamed once complete, so readers and runs
resuming after a failure never see partial output. This requires a file system with atomic
rename, such as HDFS, ABFS or a POSIX mount.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, regexp_replace, split

_HIDDEN = re.compile(r"\..*|_[^=]*")
_WORK_FOLDERS = ("_temporary", "_spark_metadata", ".spark-staging", "_draft-")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(jvm_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def split_paths(spark: SparkSession, paths: str) -> list[str]:
    """Split ``paths`` on commas outside glob braces, unless it is itself an existing path."""
    parts = [part for part in re.split(r",(?![^{]*\})", paths) if part]
    return [paths] if len(parts) < 2 or exists(spark, paths) else parts


def hidden_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return globs for the directories under ``path`` that Spark skips as hidden.

    Their names start with ``_`` or ``.``. Writers' staging and metadata directories are excluded.
    """
    fs, pattern = hadoop_path(spark, path)

    def get_dir_paths(statuses) -> list:
        return [status.getPath() for status in statuses or [] if status.isDirectory()]

    unvisited = get_dir_paths(fs.globStatus(pattern))
    hidden_globs = []
    while unvisited:
        for subdir in get_dir_paths(fs.listStatus(unvisited.pop())):
            if not subdir.getName().startswith(_WORK_FOLDERS):
                unvisited.append(subdir)
                if _HIDDEN.fullmatch(subdir.getName()):
                    hidden_globs.append(
                        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", subdir.toString())
                    )
    return hidden_globs


def _rename(spark: SparkSession, source: str, target: str, replace: bool) -> None:
    _, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(target_path.toUri(), spark._jsc.hadoopConfiguration())
    file_context.rename(source_path, target_path, options)


@contextmanager
def _staging_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Create a hidden staging directory next to ``target``, and delete it on exit."""
    fs, target_path = hadoop_path(spark, target)
    staging_dir = f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    _, staging_path = hadoop_path(spark, staging_dir)
    fs.mkdirs(staging_path)
    try:
        yield staging_dir
    finally:
        fs.delete(staging_path, True)


@contextmanager
def new_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``target`` only if the block succeeds."""
    if exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    with _staging_folder(spark, target) as staging_dir:
        yield f"{staging_dir}/output"
        _rename(spark, f"{staging_dir}/output", target, replace=False)


def check_output_file(spark: SparkSession, target: str, *inputs: str | None) -> None:
    """Raise if ``target`` could not be read back as a file, or if it overlaps an input path."""
    fs, target_path = hadoop_path(spark, target)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(f"{target} is a folder, not a file")
    if target_path.getName().startswith(("_", ".")) or set(target) & set("*?[]{}\\"):
        raise ValueError(f"Spark would take {target} for a hidden file or a pattern")
    for source in (
        path for paths in inputs if paths for path in split_paths(spark, paths)
    ):
        pattern = hadoop_path(spark, source)[1].toString()
        if any(
            fnmatchcase(target_path.toString(), pattern + suffix)
            for suffix in ("", "/*")
        ):
            raise ValueError(
                f"{target} would replace, or become part of, the input {source}"
            )


def write_text_file(lines: DataFrame, order: list[str], target: str) -> None:
    """Write the ``line`` column to a single sorted UTF-8 file, overwriting any existing one.

    A single task writes the file, so use this only for summaries of about one line per category.
    """
    spark = lines.sparkSession
    check_output_file(spark, target)
    with _staging_folder(spark, target) as staging_dir:
        lines.repartition(1).sortWithinPartitions(*order).select("line").write.text(
            f"{staging_dir}/text"
        )
        (part_file,) = (
            name
            for name in list_names(spark, f"{staging_dir}/text")
            if name.startswith("part-")
        )
        _rename(spark, f"{staging_dir}/text/{part_file}", target, replace=True)


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by :func:`write_text_file` as ``(line_no, line)`` rows."""
    lines = split(regexp_replace("value", r"\n\z", ""), "\n")
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(lines).alias("position", "line"))
        .selectExpr("position + 1L AS line_no", "line")
    )
