"""Path and file utilities that Spark's readers do not provide, for any Hadoop file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class ParquetStats(NamedTuple):
    """Parquet file statistics. ``values`` includes nulls and nested values; ``text_bytes`` is the decoded size."""

    rows: int
    values: int
    text_bytes: int


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a path or glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def exists(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_statuses(spark, pattern)) > 0


def require_path(spark: SparkSession, pattern: str) -> None:
    if not exists(spark, pattern):
        raise FileNotFoundError(f"nothing found at {pattern}")


def is_folder(spark: SparkSession, pattern: str) -> bool:
    return any(status.isDirectory() for status in _glob_statuses(spark, pattern))


def is_literal_folder(spark: SparkSession, location: str) -> bool:
    """Check whether a path is a directory, without glob expansion."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isDirectory(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    fs, _ = _get_filesystem_and_path(spark, pattern)
    statuses = _glob_statuses(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def read_parquet_stats(spark: SparkSession, uri: str) -> ParquetStats | None:
    """Read footer statistics without running a Spark job. Return None if size statistics are missing."""
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    row_count = value_count = text_bytes = 0
    for row_group in _iter_java_list(
        reader.readFooter(spark._jsc.hadoopConfiguration(), path).getBlocks()
    ):
        row_count += row_group.getRowCount()
        for column in _iter_java_list(row_group.getColumns()):
            if (size_stats := column.getSizeStatistics()) is None:
                return None
            value_count += column.getValueCount()
            text_bytes += size_stats.getUnencodedByteArrayDataBytes().orElse(0)
    return ParquetStats(row_count, value_count, text_bytes)


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Search a path recursively and return the first file name, skipping paths Spark treats as hidden."""
    fs, _ = _get_filesystem_and_path(spark, pattern)

    def search(statuses) -> str | None:
        for status in statuses:
            if status.isFile():
                return status.getPath().getName()
            name = search(
                s for s in fs.listStatus(status.getPath()) if not _is_hidden(s)
            )
            if name:
                return name
        return None

    return search(
        s
        for s in _glob_statuses(spark, pattern)
        if s.isDirectory() or not _is_hidden(s)
    )


def list_hidden_files(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list the files Spark's readers skip because their names start with ``_`` or ``.``."""
    hidden_paths = [
        path
        for path in matches(spark, pattern)
        if path.rpartition("/")[2].startswith(("_", "."))
    ]
    while exists(spark, pattern):
        hidden_paths += matches(spark, join_path(pattern, "[_.]*"))
        pattern = join_path(pattern, "[^_.]*")
    resolved_paths = (
        (name, *_get_filesystem_and_path(spark, name)) for name in hidden_paths
    )
    return [name for name, fs, path in resolved_paths if fs.isFile(path)]


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        hadoop_conf,
    )
    return target


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted on application exit. The path must not already exist."""
    folder = join_path(parent, name)
    fs, path = _get_filesystem_and_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def folder_for_now(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted on context exit. The path must not already exist."""
    folder = make_temporary_folder(spark, parent, name)
    try:
        yield folder
    finally:
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def _is_hidden(status) -> bool:
    return status.getPath().getName().startswith(("_", "."))


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(path) or []


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_java_class(spark: SparkSession, name: str):
    """Look up a class by its fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


def _iter_java_list(java_list) -> Iterator:
    """Iterate over a Java list by index, avoiding the expensive JVM exception that ends a Py4J iterator."""
    return map(java_list.get, range(java_list.size()))
