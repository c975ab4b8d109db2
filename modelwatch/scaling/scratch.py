"""Scratch storage for intermediate results, in the shared directory set by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from modelwatch.filesystem import (
    join_path,
    exists,
    folder_for_now,
    make_temporary_folder,
    qualify_path,
)

CHECKPOINT_DIR = "spark.checkpoint.dir"

_MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 1024**2,
    "parquet.page.size.row.check.min": 8,
}

_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until its scope or the application ends."""
    return join_path(
        _scope.get() or _application_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit. Results backed by them must not outlive the block."""
    with folder_for_now(
        spark, _application_folder(spark), f"scope-{uuid.uuid4().hex}"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def frees_scratch[**Arguments](
    work: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job or operator to clean up its scratch files, materializing its result if needed.

    The first argument of ``work`` must be a SparkSession or a DataFrame.
    """

    @wraps(work)
    def wrapper(spark_or_df: SparkSession | DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        )
        path = scratch_path(spark, "result")
        with scratch_scope(spark):
            result = work(spark_or_df, *args, **kwargs)
            scope_name = _scope.get().rpartition("/")[2]
            if not any(scope_name in file for file in result.inputFiles()):
                return result
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def materialize(df: DataFrame, *, long_rows: bool = False) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. Unlike an RDD checkpoint, it supports column
    pruning and gives the planner accurate size statistics.

    Spark decodes thousands of rows from a row group per batch. Set ``long_rows`` if rows contain
    large arrays, so that smaller row groups keep each batch within task memory.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.options(**(_SMALL_ROW_GROUPS if long_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize large rows as a bucketed table, so joins and aggregations on ``key`` don't shuffle them.

    Each task writes one file per bucket it has rows for. Spark only buckets named tables, so one is
    registered in the current database until its scan is planned. Dropping it leaves the files intact.
    """
    spark = df.sparkSession
    table_name = f"modelwatch_{uuid.uuid4().hex}"
    path = qualify_path(spark, scratch_path(spark, "table"))
    writer = df.write.bucketBy(min(buckets, int(spark.conf.get(_MAX_BUCKETS))), key)
    writer.saveAsTable(table_name, "parquet", path=path, **_SMALL_ROW_GROUPS)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class ScratchTable:
    """A scratch table that supports concurrent appends and is read back in a single scan."""

    def __init__(self, empty_df: DataFrame) -> None:
        self._empty = empty_df
        self._path = scratch_path(empty_df.sparkSession, "parts")

    def add(self, df: DataFrame) -> None:
        df.select(*self._empty.columns).write.parquet(
            join_path(self._path, uuid.uuid4().hex)
        )

    def read(self) -> DataFrame:
        spark = self._empty.sparkSession
        if not exists(spark, self._path):
            return self._empty
        return spark.read.schema(self._empty.schema).parquet(
            self._path, recursiveFileLookup=True
        )


def _application_folder(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    if shared_dir not in _application_folders:
        _application_folders[shared_dir] = make_temporary_folder(
            spark, shared_dir, f"modelwatch-{uuid.uuid4().hex}"
        )
    return _application_folders[shared_dir]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="modelwatch-")
