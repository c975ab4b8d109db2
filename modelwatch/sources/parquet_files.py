"""Read Parquet files with differing schemas, preserving each file's column types.

A Spark scan uses one type per column and fails on files that store a different type. This module
reads the footers on executors, groups the files by compatible schema, and scans each group
separately. Filters and projections are pushed down to every scan.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, NullType, StructType

from modelwatch.columns import resolve_column_names
from modelwatch.functions.values import quoted
from modelwatch.scaling.scratch import materialize
from modelwatch.session import run_concurrently
from modelwatch.sources.file_tasks import (
    FOOTER,
    NANOSECONDS,
    PARQUET,
    TEXT,
    UNREACHED,
    UNREADABLE,
    read_footer,
)
from modelwatch.sources.listing import list_files, reader_with_base_path

_ALL_NULL = NullType().json()


@dataclass
class FileGroup:
    """Files with compatible schemas that can be read in a single scan.

    ``columns`` maps each lowercase source column name to its data type and resolved name.
    """

    columns: dict[str, tuple[str, str]] = field(default_factory=dict)
    patterns: list[str] = field(default_factory=list)

    def admits(self, columns: dict[str, tuple[str, str]]) -> bool:
        return all(
            self.columns.get(name, column) == column for name, column in columns.items()
        )

    def scan(self, reader: DataFrameReader) -> DataFrame:
        """Read the files with lowercase column names. Columns missing from a file are null."""
        types = {name: dtype for name, (dtype, _) in self.columns.items()}
        read_types = {
            name: LongType().json() if dtype == NANOSECONDS else dtype
            for name, dtype in types.items()
        }
        fields = [
            {"name": n, "type": json.loads(dtype)}
            for n, dtype in read_types.items()
            if dtype != _ALL_NULL
        ]
        timestamp_cols = {
            name: _nanos_to_timestamp(name)
            for name, dtype in types.items()
            if dtype == NANOSECONDS
        }
        null_cols = {
            name: lit(None) for name, dtype in types.items() if dtype == _ALL_NULL
        }
        df = reader.schema(StructType.fromJson({"fields": fields})).parquet(
            *self.patterns
        )
        return df.withColumns(timestamp_cols | null_cols)


def scan_parquet(
    spark: SparkSession, path: str, declared: Sequence[str], *, only: Sequence[str] = ()
) -> list[DataFrame]:
    """Read the Parquet files at ``path`` as one DataFrame per group of compatible schemas.

    Names are resolved by ``resolve_column_names``. ``only`` optionally restricts the scan to the
    given files. Any file that is not readable Parquet causes an error.
    """
    reader, paths = (
        (reader_with_base_path(spark, path), only) if only else (spark.read, [path])
    )
    if (merged_df := _scan_if_compatible(reader, paths, declared)) is not None:
        return [merged_df]
    footers_df = read_footers(list_files(spark, paths, recursive=False))
    if invalid_file := footers_df.where(col("kind") != PARQUET).first():
        raise ValueError(
            f"cannot read {invalid_file.path}: {invalid_file.problem or 'it is no Parquet file'}"
        )
    groups = group_files_by_schema(footers_df, declared)
    return [
        _bind_columns(group.scan(reader_with_base_path(spark, path)), group)
        for group in groups
    ]


def read_footers(files_df: DataFrame) -> DataFrame:
    """Return ``path``, ``pattern`` and the ``file_tasks.FOOTER`` columns for each listed file."""
    spark = files_df.sparkSession
    schema = pa.schema([("path", pa.string()), ("pattern", pa.string()), *FOOTER])

    def read_footer_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [file | read_footer(file["path"]) for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(records, schema)

    footers_df = materialize(
        files_df.select("path", "pattern").mapInArrow(
            read_footer_batches, from_arrow_schema(schema)
        )
    )
    unreachable = (
        footers_df.where(col("kind") == UNREACHED).select("path", "pattern").collect()
    )
    if not unreachable:
        return footers_df
    fallback_footers = run_concurrently(
        spark,
        lambda file: file.asDict() | _read_footer_with_spark(spark, file),
        unreachable,
    )
    reachable_df = footers_df.where(col("kind") != UNREACHED)
    return reachable_df.union(
        spark.createDataFrame(pa.Table.from_pylist(fallback_footers, schema))
    )


def group_files_by_schema(
    footers_df: DataFrame, declared: Sequence[str] = ()
) -> list[FileGroup]:
    """Group Parquet files by compatible footer schema. The result is independent of file order."""
    hashed_df = footers_df.withColumn("layout", xxhash64("names", "types"))
    groups: list[FileGroup] = []
    groups_by_hash: dict[int, FileGroup] = {}
    for names, types, schema_hash in sorted(
        hashed_df.select("names", "types", "layout").distinct().collect()
    ):
        columns = dict(
            zip(
                map(str.lower, names), zip(types, resolve_column_names(names, declared))
            )
        )
        target_group = next((group for group in groups if group.admits(columns)), None)
        if target_group is None:
            groups.append(target_group := FileGroup())
        target_group.columns |= columns
        groups_by_hash[schema_hash] = target_group
    for pattern, schema_hash in sorted(hashed_df.select("pattern", "layout").collect()):
        groups_by_hash[schema_hash].patterns.append(pattern)
    return groups


def _scan_if_compatible(
    reader: DataFrameReader, paths: Sequence[str], declared: Sequence[str]
) -> DataFrame | None:
    """Read all files in a single scan with schema merging.

    Returns None if types conflict or are unsupported, or if two names resolve to the same column.
    """
    try:
        df = reader.parquet(*paths, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" in str(error) or "PARQUET_TYPE_ILLEGAL" in str(error):
            return None
        raise
    columns = resolve_column_names(df.columns, declared)
    is_unambiguous = columns == [
        resolve_column_names([name], declared)[0] for name in df.columns
    ]
    return df.toDF(*columns) if is_unambiguous else None


def _bind_columns(rows: DataFrame, group: FileGroup) -> DataFrame:
    """Coalesce source columns that resolve to the same name. Each file contains at most one of them."""
    source_cols = defaultdict(list)
    for name, (_, resolved_name) in group.columns.items():
        source_cols[resolved_name].append(col(quoted(name)))
    partition_cols = [
        quoted(name) for name in rows.columns if name.lower() not in group.columns
    ]
    return rows.select(
        *(coalesce(*cols).alias(name) for name, cols in source_cols.items()),
        *partition_cols,
    )


def _read_footer_with_spark(spark: SparkSession, file: Row) -> dict:
    """Read the footer of a file that only Hadoop can open.

    This triggers Spark jobs, so it is only attempted for files with a ``.parquet`` extension.
    """
    if not file.path.endswith(".parquet"):
        return {"kind": TEXT}
    try:
        df = spark.read.parquet(file.pattern)
        types = [column.dataType.json() for column in df.schema]
        return {
            "kind": PARQUET,
            "names": df.columns,
            "types": types,
            "row_count": df.count(),
        }
    except (PySparkException, Py4JJavaError) as error:
        return {"kind": UNREADABLE, "problem": str(error).partition("\n")[0]}


def _nanos_to_timestamp(name: str) -> Column:
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * ({quoted(name)} DIV 1000)"
    )
