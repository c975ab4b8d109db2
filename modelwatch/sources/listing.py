"""List the files at a path, including hidden files that Spark's readers skip by name."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, col, regexp_replace

from modelwatch import filesystem
from modelwatch.scaling.scratch import scratch_path
from modelwatch.sources import file_tasks
from modelwatch.sources.file_tasks import copy

# Pickle the module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(file_tasks)

# Completion markers, checksums and partial copies.
_MARKER = re.compile(
    r"(/_SUCCESS|/_(common_)?metadata|/\.DS_Store|\.crc|\.tmp|\._COPYING_)$"
)
_WILDCARD = r"[\\{}\[\]*?]"


def list_files(
    spark: SparkSession, paths: Sequence[str], *, recursive: bool = True
) -> DataFrame:
    """List the non-empty files visible to Spark's readers under ``paths``, without opening them.

    ``path`` is the file URI as reported by a scan, and ``pattern`` is the glob-escaped path to pass
    to a reader.
    """
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=recursive)
    return files_df.select(
        col("_metadata.file_path").alias("path"),
        regexp_replace(files_df["path"], _WILDCARD, r"\\$0").alias("pattern"),
        col("_metadata.file_modification_time").alias("modified"),
    )


def collect_path_patterns(files_df: DataFrame) -> list[str]:
    """Collect the files' glob-escaped paths to the driver, which needs such a list to plan any scan."""
    return sorted(files_df.select("pattern").toArrow()["pattern"].to_pylist())


def reader_with_base_path(spark: SparkSession, path: str) -> DataFrameReader:
    """Return a reader that preserves partition columns when reading individual files under ``path``."""
    return spark.read.options(
        **({"basePath": path} if filesystem.is_literal_folder(spark, path) else {})
    )


def list_hidden_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark treats as hidden, excluding marker files left by writers."""
    return [
        file
        for file in filesystem.list_hidden_files(spark, path)
        if not _MARKER.search(file)
    ]


def stage_hidden_files(
    spark: SparkSession, folders: Mapping[str, Sequence[str]]
) -> list[str]:
    """Copy hidden files to a staging directory under names that Spark will read.

    ``folders`` maps each file to its target subdirectories. Returns a list containing the staging
    directory, or an empty list if there are no files.
    """
    if not folders:
        return []
    staging_dir = scratch_path(spark, "hidden")
    targets = {
        file: filesystem.qualify_path(
            spark,
            filesystem.join_path(
                staging_dir, *subdirs, f"copy{file.rpartition('/')[2]}"
            ),
        )
        for file, subdirs in folders.items()
    }

    @arrow_udf("boolean")
    def copy_files(sources: pa.Array, destinations: pa.Array) -> pa.Array:
        pairs = zip(sources.to_pylist(), destinations.to_pylist())
        return pa.array(
            [copy(*(quote(path, "/:@") for path in pair)) for pair in pairs], pa.bool_()
        )

    pairs_df = spark.createDataFrame(
        pa.table({"source": list(targets), "target": list(targets.values())})
    )
    for source, succeeded in pairs_df.select(
        "source", copy_files("source", "target")
    ).collect():
        if not succeeded:
            filesystem.copy_file(spark, source, targets[source])
    return [staging_dir]
