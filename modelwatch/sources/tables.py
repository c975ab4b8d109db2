"""Reading tables from Parquet, CSV or JSON into their declared schemas."""

from __future__ import annotations

import json
import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    spark_partition_id,
)

from modelwatch import filesystem
from modelwatch.filesystem import join_path
from modelwatch.functions.values import as_ddl, quoted
from modelwatch.sources.csv_files import scan_csv
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.listing import (
    list_hidden_data_files,
    reader_with_base_path,
    stage_hidden_files,
)
from modelwatch.sources.parquet_files import scan_parquet
from modelwatch.sources.schemas import Table

log = logging.getLogger(__name__)

# Errors raised by missing, corrupt or schema-incompatible input, in Python or inside a Spark job.
JOB_ERRORS = (OSError, ValueError, PySparkException, Py4JJavaError)

_EXTENSION = re.compile(r"\.(parquet|csv|json)(\.(gz|bz2))?/?$")
_INTEGER_TYPE = re.compile(r"(tiny|small|big)?int")
_FRACTIONAL_TYPE = re.compile(r"float|double|decimal\(.*\)")
_MIN_BYTES_PER_TASK = 128 * 1024
# Spark's default minimum and maximum file split sizes.
_SMALLEST_SPLIT = 4 * 1024**2
_LARGEST_SPLIT = 128 * 1024**2


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's path in a directory that has one Parquet file or subdirectory per table."""
    return join_path(data_dir, f"{table.name}.parquet")


def table_paths(data_dir: str, *tables: Table) -> list[str]:
    return [table_path(data_dir, table) for table in tables]


def load(
    spark: SparkSession, data_dir: str, table: Table, *, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir``. Set ``spread`` to repartition small inputs before costly per-row work."""
    path = table_path(data_dir, table)
    df = spark.read.schema(table.ddl).parquet(path)
    return repartition_small_input(df, path) if spread else df


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition an input that has too few row groups to use the available cores.

    Each row group is read by a single task. Inputs with enough files, bytes or row groups to keep
    most cores busy are returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    scan_tasks = len(df.inputFiles())
    if scan_tasks >= cores:
        return df
    size_bytes = filesystem.size_in_bytes(spark, path)
    if size_bytes >= cores * _LARGEST_SPLIT:
        return df
    if size_bytes >= cores * _SMALLEST_SPLIT:
        scan_tasks = df.select(spark_partition_id()).distinct().count()
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions) if 0 < 2 * scan_tasks <= num_partitions else df
    )


def read_table(
    spark: SparkSession,
    path: str,
    table: Table,
    *,
    defaults: Mapping[str, object] | None = None,
    fill: bool = True,
    spread: bool = False,
    keep_broken: bool = False,
) -> DataFrame:
    """Read a file, a directory or a keyed table, resolving columns by name.

    The format is inferred from the extension. Each file is read with its own schema, including
    hidden files (names starting with ``_`` or ``.``). A missing path raises an error, as does a
    required column missing from every file, unless ``defaults`` supplies a value for its nulls.
    Optional columns missing from every file are added as nulls, or omitted if ``fill`` is false.
    Undeclared columns follow the declared ones, widened to a type common to all files. See
    ``scan_csv`` for ``keep_broken``.
    """
    filesystem.require_path(spark, path)
    df = _scan(spark, path, table, keep_broken)
    if spread:
        df = repartition_small_input(df, path)
    for name, value in (defaults or {}).items():
        if value is not None:
            cast_expr = _cast_expression(
                name, dict(df.dtypes).get(name), table.columns[name]
            )
            df = df.withColumn(name, coalesce(expr(cast_expr), lit(value)))
    missing_columns = [name for name in table.required if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing_columns)}")
    return conform_to_schema(df, table, fill=fill)


def read_files(
    spark: SparkSession,
    path: str,
    table: Table,
    patterns: Sequence[str],
    hidden_files: Sequence[str] = (),
) -> DataFrame:
    """Read the listed files under ``path``, each with its own schema, and select the declared columns.

    Formats may be mixed. A file without a recognised extension uses the directory's format, unless
    it is in ``hidden_files``, in which case it is skipped, as in ``read_table``. Columns missing
    from a file are null.
    """
    dfs = []
    for fmt, files in _group_by_format(patterns).items():
        dfs += _parts(
            spark,
            path,
            fmt or file_format(spark, path),
            table,
            keep_broken=False,
            only=files,
        )
    for fmt, files in _group_by_format(hidden_files).items():
        for root in _stage_hidden_files_under(spark, path, files) if fmt else ():
            dfs += _parts(spark, root, fmt, table, keep_broken=False)
    if not dfs:
        return empty_table(spark, table.columns)
    return conform_to_schema(_conform_and_union(dfs, table), table).select(
        *table.columns
    )


def conform_to_schema(df: DataFrame, table: Table, *, fill: bool = True) -> DataFrame:
    """Reorder and cast columns to match the table schema. Values that cannot be cast become null."""
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    declared_exprs = [
        f"{_cast_expression(name, source_types.get(name.lower()), data_type)} AS {quoted(name)}"
        for name, data_type in table.columns.items()
        if fill or name.lower() in source_types
    ]
    declared_names = {name.lower() for name in table.columns}
    extra_columns = [
        quoted(name) for name in df.columns if name.lower() not in declared_names
    ]
    return df.selectExpr(*declared_exprs, *extra_columns)


def read_or_empty(
    spark: SparkSession, path: str | None, table: Table, **options
) -> DataFrame:
    """Read an optional input with ``read_table``, or return an empty DataFrame if ``path`` is None."""
    if path is None:
        return empty_table(spark, table.columns)
    return read_table(spark, path, table, **options)


def read_first_usable(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> DataFrame:
    """Return the first readable copy of a table from ``paths``.

    Each copy is validated with a full scan, except the last, which has no fallback.
    """
    failures = []
    for path in paths:
        try:
            df = read_table(spark, path, table)
            if path != paths[-1]:
                df.write.format("noop").mode("append").save()
        except JOB_ERRORS as error:
            failures.append(f"{path}: {first_line(error)}")
            log.warning("Skipping %s", failures[-1])
        else:
            return df
    raise FileNotFoundError(f"no usable copy of {table.name}: " + "; ".join(failures))


def open_keyed_table(
    directory: str, name: str, table: Table, initial_df: DataFrame
) -> KeyedTable:
    """Open a job's own copy of a table, which contains ``initial_df`` until the first write."""
    return KeyedTable(
        join_path(directory, name),
        table.key,
        initial_df.select(*table.columns),
        table.hot_keys,
    )


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so scanning it needs no Python worker."""
    records = from_json(lit(json.dumps(rows)), f"array<struct<{as_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(inline(records))


def first_line(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]


def file_format(spark: SparkSession, path: str) -> str | None:
    """Infer ``parquet``, ``csv`` or ``json`` from the extension, or return None for an empty directory."""
    name = filesystem.find_first_data_file(spark, path)
    if name is None:
        return None
    extension = _EXTENSION.search(name) or _EXTENSION.search(str(path))
    if extension is None:
        raise ValueError(f"unsupported file format: {name}")
    return extension[1]


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``read_table`` would find any data file at ``path``."""
    return bool(
        filesystem.find_first_data_file(spark, path) or _hidden_files(spark, path)
    )


def _scan(spark: SparkSession, path: str, table: Table, keep_broken: bool) -> DataFrame:
    if table.key and filesystem.exists(spark, join_path(path, "revision=*")):
        return KeyedTable(
            path, table.key, empty_table(spark, table.columns), table.hot_keys
        ).read()
    fmt, roots = _format_and_roots(spark, path)
    if fmt is None:
        raise FileNotFoundError(f"no data files in {path}")
    return _conform_and_union(
        [df for root in roots for df in _parts(spark, root, fmt, table, keep_broken)],
        table,
    )


def _parts(
    spark: SparkSession,
    root: str,
    fmt: str,
    table: Table,
    keep_broken: bool,
    only: Sequence[str] = (),
) -> list[DataFrame]:
    """Scan the files of one format under ``root``, restricted to ``only`` if given."""
    if fmt == "parquet":
        return scan_parquet(spark, root, list(table.columns), only=only)
    if fmt == "csv":
        return [
            scan_csv(
                spark, root, list(table.columns), keep_broken=keep_broken, only=only
            )
        ]
    reader = reader_with_base_path(spark, root) if only else spark.read
    return [reader.schema(table.ddl).json(list(only) or root, mode="FAILFAST")]


def _conform_and_union(dfs: Sequence[DataFrame], table: Table) -> DataFrame:
    return (
        dfs[0]
        if len(dfs) == 1
        else _union_with_type_widening(
            [conform_to_schema(df, table, fill=False) for df in dfs]
        )
    )


def _format_and_roots(spark: SparkSession, path: str) -> tuple[str | None, list[str]]:
    """Return the file format at ``path`` and the root paths to scan, including staged hidden files."""
    visible_format = file_format(spark, path)
    hidden_formats = _hidden_files(spark, path)
    if not hidden_formats:
        return visible_format, [path]
    read_format = visible_format or min(hidden_formats.values())
    staged_roots = _stage_hidden_files_under(
        spark,
        path,
        [file for file, fmt in hidden_formats.items() if fmt == read_format],
    )
    return read_format, [path] * bool(visible_format) + staged_roots


def _stage_hidden_files_under(
    spark: SparkSession, path: str, hidden_files: Sequence[str]
) -> list[str]:
    """Stage files with ``stage_hidden_files``, preserving their subdirectories relative to ``path``."""
    depth = filesystem.qualify_path(spark, path).count("/")
    return stage_hidden_files(
        spark, {file: file.split("/")[depth + 1 : -1] for file in hidden_files}
    )


def _group_by_format(files: Sequence[str]) -> dict[str | None, list[str]]:
    """Group files by the format of their extension, using None for unrecognised extensions."""
    groups = defaultdict(list)
    for file in files:
        extension = _EXTENSION.search(file)
        groups[extension and extension[1]].append(file)
    return groups


def _hidden_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each hidden file with a recognised extension to its format."""
    return {
        file: extension[1]
        for file in list_hidden_data_files(spark, path)
        if (extension := _EXTENSION.search(file))
    }


def _union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening each column to a common type."""
    column_types = defaultdict(set)
    for name, data_type in (column for df in dfs for column in df.dtypes):
        column_types[name.lower()].add(data_type)

    def widen_types(df: DataFrame) -> DataFrame:
        return df.select(
            *(
                col(quoted(n)).cast(_common_type(column_types[n.lower()]))
                for n in df.columns
            )
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(widen_types, dfs)
    )


def _common_type(types: set[str]) -> str:
    types = types - {"void"} or {"string"}
    if len(types) == 1:
        return min(types)
    if all(map(_INTEGER_TYPE.fullmatch, types)):
        return "bigint"
    return (
        "double"
        if all(
            _INTEGER_TYPE.fullmatch(t) or _FRACTIONAL_TYPE.fullmatch(t) for t in types
        )
        else "string"
    )


def _cast_expression(name: str, source_type: str | None, target_type: str) -> str:
    name = quoted(name)
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if source_type == target_type:
        return name
    # Tools that store nullable integers as floats export 1 as 1.0. Non-integral values become null.
    if _INTEGER_TYPE.fullmatch(target_type) and source_type == "string":
        return f"try_cast(regexp_replace({name}, '[.]0*$', '') AS {target_type})"
    if _INTEGER_TYPE.fullmatch(target_type) and _FRACTIONAL_TYPE.fullmatch(source_type):
        return f"IF({name} % 1 = 0, try_cast({name} AS {target_type}), NULL)"
    return f"try_cast({name} AS {target_type})"
