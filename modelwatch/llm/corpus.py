"""Corpus table readers, plus the column expressions and helpers shared by corpus operators."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from modelwatch.filesystem import join_path
from modelwatch.llm.arrays import BATCH_BYTES
from modelwatch.scaling.scratch import materialize, materialize_bucketed
from modelwatch.sources.tables import repartition_small_input

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONF_LOCK = threading.Lock()


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents`` or ``labels``, repartitioning a single small file across cores."""
    path = join_path(data_dir, f"{name}.parquet")
    return repartition_small_input(spark.read.parquet(path), path)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the given columns to avoid column name collisions."""
    return documents.select(col("doc_id").cast("long"), sanitized_text(), *extra_cols)


def with_text_hash(texts: DataFrame) -> DataFrame:
    """Add ``text_hash`` to distinguish rows with duplicate or null ids."""
    return texts.withColumn("text_hash", xxhash64("text"))


def materialize_with_cleanup(df: DataFrame, *, long_rows: bool = False) -> DataFrame:
    """Run ``materialize`` and clean up its shuffle files, which are not needed once the table is written."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, long_rows=long_rows)


def materialize_bucketed_with_cleanup(
    df: DataFrame, key: str, buckets: int
) -> DataFrame:
    """Like ``materialize_with_cleanup``, but bucket large rows that several steps join or group by ``key``."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize_bucketed(df, key, buckets)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to a few megabytes.

    Default batches can be tens of megabytes, and every task holds several copies off-heap.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, str(2 * BATCH_BYTES))


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config. It is session-wide, so only the thread that changed it restores it."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value.lower() != value:
            with _CONF_LOCK:
                spark.conf.set(name, previous_value)
