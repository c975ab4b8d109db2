"""Spark session settings that control how the library distributes work.

These settings only affect the physical plan, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

MAX_BROADCAST_BYTES = "spark.modelwatch.maxBroadcastBytes"
MIN_SLICE_ROWS = "spark.modelwatch.minSliceRows"
CONCURRENT_JOBS = "spark.modelwatch.concurrentJobs"

Item = TypeVar("Item")
Result = TypeVar("Result")


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, as a table's maximum measured size in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a group is not worth the overhead."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "10000"))


def block_rows(spark: SparkSession) -> int:
    """Return the number of rows per task when a group is split into fixed-size blocks."""
    return 10 * min_slice_rows(spark)


def task_count(spark: SparkSession) -> int:
    """Return the tasks per shuffle: the larger of shuffle partitions and default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a bounded thread pool, so its Spark jobs run concurrently.

    Tree training runs as a sequence of short stages, so a single fit leaves executors idle.
    """
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_JOBS, "4"))) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
