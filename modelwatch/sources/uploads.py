"""Reading raw CSV uploads into a table of numbered lines.

Spark's CSV reader applies one header to all files. Each upload has its own header, so uploads are
read as text, which also lets a single large file be split across tasks.

A file inherits attributes from parent directories named ``model_name=...``, ``store=...``,
``file_name=...`` or ``file_id=...``. Files under the same ``file_id`` are parts of one upload,
ordered by path, and each part repeats the header. Any other file is a separate upload, identified
by a hash of its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    spark_partition_id,
    substring_index,
    try_url_decode,
    when,
)

from modelwatch import filesystem
from modelwatch.columns import DEFAULT_MODEL, MODEL
from modelwatch.functions.values import stable_id
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.scratch import materialize
from modelwatch.session import min_slice_rows
from modelwatch.sources.listing import list_hidden_data_files, stage_hidden_files
from modelwatch.sources.schemas import UPLOAD_LINES
from modelwatch.sources.tables import empty_table, read_table

# The directory name Spark uses for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_uploads(
    spark: SparkSession,
    path: str,
    model_name: str = DEFAULT_MODEL,
    *,
    lines_table: bool = False,
) -> DataFrame:
    """Read the lines of all files at ``path``, including hidden files.

    With ``lines_table``, ``path`` is read as an existing table of upload lines. ``model_name``
    applies to files whose directories specify no model. A missing path raises an error.
    """
    if lines_table:
        return read_table(spark, path, UPLOAD_LINES, spread=True)
    return read_lines(spark, upload_roots(spark, path), model_name)


def upload_roots(spark: SparkSession, path: str) -> list[str]:
    """Return the root paths to scan for all uploads at ``path``, staging any hidden files."""
    filesystem.require_path(spark, path)
    return [path, *stage_hidden_uploads(spark, list_hidden_data_files(spark, path))]


def stage_hidden_uploads(spark: SparkSession, hidden_files: Sequence[str]) -> list[str]:
    """Stage uploads with ``stage_hidden_files``, under partition directories that preserve their attributes."""

    def build_partition_dirs(file: str) -> list[str]:
        *parents, name = file.split("/")
        file_id = int.from_bytes(hashlib.sha256(file.encode()).digest()[:7])
        return [
            f"file_id={file_id}",
            f"file_name={quote(name)}",
            *(part for part in parents if "=" in part),
        ]

    return stage_hidden_files(
        spark, {file: build_partition_dirs(file) for file in hidden_files}
    )


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    model_name: str = DEFAULT_MODEL,
    *,
    skip_damaged: bool = False,
) -> DataFrame:
    """Recursively read all lines under ``paths`` into the ``UPLOAD_LINES`` schema.

    ``skip_damaged`` ignores corrupt files and is meant for callers that validate the counts themselves.
    """
    if not paths:
        return empty_table(spark, UPLOAD_LINES.columns)
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=skip_damaged
    )
    text_df = reader.text(list(paths)).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
    return _with_line_numbers(text_df, model_name)


def _with_line_numbers(text_df: DataFrame, model_name: str) -> DataFrame:
    """Assign line numbers within each upload, using each line's file path and split offset.

    A task reads a split's lines in order, so they get consecutive IDs. A line's number is the
    upload's cumulative line count through its split, minus its distance from that split's last ID.
    """
    split_keys = ["path", "split_start"]
    scan_columns = {
        "id": monotonically_increasing_id(),
        "scan_task": spark_partition_id(),
    }
    lines_df = materialize(text_df.withColumns(scan_columns))
    upload_window = Window.partitionBy("file_id").orderBy(*split_keys)
    repeats_header = (col("split_start") == 0) & (row_number().over(upload_window) > 1)
    line_count = col("last_id") - col("first_id") + 1
    split_lookup = LookupTable(
        lines_df.groupBy(*split_keys)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.max("scan_task").alias("task"),
        )
        .withColumns(file_attributes(model_name))
        .withColumn("first_id", col("first_id") + repeats_header.cast("int"))
        .withColumn("offset", F.sum(line_count).over(upload_window) - col("last_id"))
    )
    # Spark packs the largest files into scan tasks first, which can skew most lines into one task.
    cores = text_df.sparkSession.sparkContext.defaultParallelism
    task_counts_df = split_lookup.rows.groupBy("task").agg(
        F.sum(line_count).alias("lines")
    )
    total_lines, max_task_lines = (
        n or 0 for n in task_counts_df.agg(F.sum("lines"), F.max("lines")).first()
    )
    if max_task_lines > max(
        min_slice_rows(text_df.sparkSession), 2 * total_lines / cores
    ):
        lines_df = lines_df.repartition(cores, "id")
    return (
        split_lookup.attach(lines_df, split_keys)
        .filter(col("id") >= col("first_id"))
        .withColumn("line_no", col("id") + col("offset"))
        .select(*UPLOAD_LINES.columns)
    )


def file_attributes(model_name: str = DEFAULT_MODEL) -> dict[str, Column]:
    """Return expressions that parse upload attributes from the ``path`` column of a file scan."""

    def extract_partition_value(name: str) -> Column:
        # Decode twice: Spark escapes the partition value, then reports the resulting path as a URI.
        value = regexp_extract("path", f".*/{name}=([^/]+)/", 1)
        return when(value == _NULL_PARTITION_VALUE, "").when(
            value != "", _unescape(_unescape(value))
        )

    return {
        "file_id": coalesce(
            extract_partition_value("file(?:_id)?").try_cast("long"), stable_id("path")
        ),
        "store": coalesce(extract_partition_value("store"), lit("local")),
        "file_name": coalesce(
            extract_partition_value("file_name"),
            _unescape(substring_index("path", "/", -1)),
        ),
        MODEL: coalesce(extract_partition_value(MODEL), lit(model_name)),
    }


def _unescape(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
