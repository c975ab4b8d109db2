"""Streaming ingestion from landing directories, supporting hidden files and per-file schemas.

Spark's file source ignores files whose names start with ``_`` or ``.`` and applies one schema to the rest.
This source therefore lists the directory itself and appends new files to a ledger, oldest first, in
pages of bounded size. The stream reads one page per micro-batch, so its checkpoint is an offset into
the ledger: each file is registered once and each page is processed once, even if a run is interrupted.

A stream's ledger is stored at ``arrivals/<name>`` under the output directory. Files are tracked by path,
so a file must be complete when it lands and is not reprocessed if it is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from modelwatch.filesystem import join_path, exists, require_path
from modelwatch.scaling.scratch import scratch_scope
from modelwatch.sources.listing import list_hidden_data_files, list_files
from modelwatch.sources.schemas import Table
from modelwatch.sources.tables import empty_table, literal_rows, read_files
from modelwatch.sources.uploads import stage_hidden_uploads

# ``source`` is the index of a file's directory among the stream's inputs. Hidden files have a null
# pattern, since Spark's readers cannot load them directly.
_LEDGER_SCHEMA = "source int, path string, pattern string"
_FILES_PER_PAGE = 10_000


@dataclass(frozen=True)
class LandingFileSource:
    """A streaming source that reads new files for one or more tables, up to ``max_files`` per micro-batch.

    Parquet, CSV and JSON may be mixed, and each file is read with its own schema. ``shape`` receives
    one DataFrame per source, with exactly the declared columns, and combines them into a micro-batch.
    """

    spark: SparkSession
    sources: Sequence[tuple[str, Table]]
    max_files: int | None = None
    shape: Callable[..., DataFrame] = lambda df: df

    def nothing(self) -> DataFrame:
        """Return an empty DataFrame with the micro-batch schema."""
        return self.shape(
            *(empty_table(self.spark, table.columns) for _, table in self.sources)
        )

    def drain(
        self, handler: Callable[[DataFrame, int], None], output: str, name: str
    ) -> None:
        """Call ``handler`` with each new micro-batch and its batch ID until all files are processed."""

        def process_files(files_by_source: list[_LandedFiles], batch_id: int) -> None:
            source_dfs = [
                read_files(self.spark, path, table, files.patterns, files.hidden)
                for (path, table), files in zip(
                    self.sources, files_by_source, strict=True
                )
            ]
            handler(self.shape(*source_dfs), batch_id)

        _process_available_files(
            self.spark,
            [path for path, _ in self.sources],
            process_files,
            output,
            name,
            self.max_files,
        )


def drain_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    handler: Callable[[list[str], int], None],
    output: str,
    name: str,
    max_files: int | None = None,
) -> None:
    """Call ``handler`` with Spark-readable paths for new uploads, up to ``max_files`` files per micro-batch."""

    def process_files(files_by_source: list[_LandedFiles], batch_id: int) -> None:
        (files,) = files_by_source
        handler([*files.patterns, *stage_hidden_uploads(spark, files.hidden)], batch_id)

    _process_available_files(
        spark, [landing_dir], process_files, output, name, max_files
    )


@dataclass(frozen=True)
class _LandedFiles:
    """The files from one landing directory in a single ledger page."""

    patterns: list[str] = field(default_factory=list)
    hidden: list[str] = field(default_factory=list)


def _process_available_files(
    spark: SparkSession,
    landing_dirs: Sequence[str],
    handler: Callable[[list[_LandedFiles], int], None],
    output: str,
    name: str,
    max_files: int | None,
) -> None:
    ledger_path = join_path(output, "arrivals", name)
    checkpoint_path = join_path(output, "checkpoints", name)
    if exists(spark, join_path(checkpoint_path, "offsets", "[0-9]*")) and not exists(
        spark, ledger_path
    ):
        raise FileNotFoundError(
            f"{checkpoint_path} has no ledger at {ledger_path}, so files would count twice"
        )
    _register_new_files(spark, landing_dirs, ledger_path, max_files or _FILES_PER_PAGE)
    if not exists(spark, ledger_path):
        return

    def process_page(page_df: DataFrame, batch_id: int) -> None:
        files_by_source = [_LandedFiles() for _ in landing_dirs]
        for source, path, pattern in page_df.collect():
            (
                files_by_source[source].patterns
                if pattern
                else files_by_source[source].hidden
            ).append(pattern or path)
        with scratch_scope(spark):
            handler(files_by_source, batch_id)

    # By default Spark ignores new files that are over a week older than the latest file it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", maxFilesPerTrigger=1)
    ledger_stream = reader.schema(_LEDGER_SCHEMA).parquet(
        ledger_path, recursiveFileLookup=True
    )
    writer = ledger_stream.writeStream.foreachBatch(process_page).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=checkpoint_path).awaitTermination()


def _register_new_files(
    spark: SparkSession, landing_dirs: Sequence[str], ledger_path: str, page_size: int
) -> None:
    listings = [
        _list_landing_files(spark, path).withColumn("source", lit(i))
        for i, path in enumerate(landing_dirs)
    ]
    new_files_df = reduce(DataFrame.union, listings)
    if exists(spark, ledger_path):
        registered_df = spark.read.schema(_LEDGER_SCHEMA).parquet(
            ledger_path, recursiveFileLookup=True
        )
        new_files_df = new_files_df.join(registered_df, ["source", "path"], "left_anti")
    if not new_files_df.isEmpty():
        # Pages are processed in write order, so write them from a single task.
        sorted_df = new_files_df.repartition(1).sortWithinPartitions(
            asc_nulls_last("modified"), "path"
        )
        writer = sorted_df.select("source", "path", "pattern").write.option(
            "maxRecordsPerFile", page_size
        )
        # Use a unique directory so partial output from an interrupted run is never committed with this write.
        writer.parquet(join_path(ledger_path, uuid.uuid4().hex))


def _list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    require_path(spark, landing_dir)
    hidden_df = literal_rows(
        spark,
        [{"path": f} for f in list_hidden_data_files(spark, landing_dir)],
        {"path": "string"},
    )
    return list_files(spark, [landing_dir]).unionByName(
        hidden_df, allowMissingColumns=True
    )
