"""Writers for job outputs.

Each output is a named subdirectory of the job's output directory. Rewriting an output overwrites
only that subdirectory, or only the partitions being written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    DoubleType,
    MapType,
    StructType,
)

from modelwatch.filesystem import join_path, require_path
from modelwatch.functions.csv_text import format_cell
from modelwatch.functions.values import finite_or_null, quoted
from modelwatch.scaling.joins import repartition_for_write
from modelwatch.session import min_slice_rows, task_count

# Spark's CSV defaults trim whitespace, escape quotes with a backslash and drop microseconds.
_LOSSLESS_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_parquet(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet output and return a DataFrame that reads it back."""
    path = join_path(folder, name)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write CSV files with a header. The data round-trips losslessly through ``read_csv_output``."""
    path = join_path(folder, name)
    rows.write.mode("overwrite").partitionBy(*partition_by).options(
        **_LOSSLESS_CSV
    ).csv(path)
    return path


def write_json(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one strict JSON document per row, keeping null fields, and read the output back."""
    path = join_path(folder, name)
    sanitize_json_values(rows).write.mode("overwrite").json(
        path, ignoreNullFields=False
    )
    return read_json_output(rows.sparkSession, path, rows.schema)


def publish_csv(rows: DataFrame, folder: str, name: str, unit: str) -> str:
    """Write CSV partitioned by the ``unit`` column, overwriting only the partitions present in ``rows``."""
    path = join_path(folder, name)
    serialized_cols = {
        column.name: format_cell(col(quoted(column.name)), column.dataType)
        for column in rows.schema
        if isinstance(column.dataType, BinaryType)
        or not isinstance(column.dataType, AtomicType)
    }
    output_df = repartition_for_write(rows, [unit]).withColumns(
        {**serialized_cols, unit_folder(unit): col(unit)}
    )
    _partition_overwrite_writer(output_df, unit).options(**_LOSSLESS_CSV).csv(path)
    return path


def publish_csv_lines(
    lines_df: DataFrame, headers_df: DataFrame, folder: str, name: str
) -> str:
    """Write preformatted CSV lines like ``publish_csv``, with a separate header for each partition.

    ``lines_df`` has a partition key, a positive line number and the text; ``headers_df`` has the key and
    the text. Any columns before the key, such as the model, become outer partition columns. Large
    partitions are split across multiple tasks, and every output file starts with the header.
    """
    spark = lines_df.sparkSession
    path = join_path(folder, name)
    *outer_cols, unit = map(unit_folder, headers_df.columns[:-1])
    partition_cols = [*outer_cols, unit]
    num_tasks = task_count(spark)
    bucket = floor(col("line_no") / min_slice_rows(spark)) % num_tasks
    body_df = lines_df.toDF(*partition_cols, "line_no", "value").withColumn(
        "lane", bucket
    )
    header_lines_df = headers_df.toDF(*partition_cols, "value").withColumn(
        "line_no", lit(0)
    )
    buckets_df = (
        body_df.select(unit, "lane")
        .union(header_lines_df.select(unit, lit(0)))
        .distinct()
    )
    partition_id = (pmod(F.hash(unit), lit(num_tasks)) + col("lane")).cast("int")
    output_df = body_df.unionByName(
        header_lines_df.join(buckets_df, unit)
    ).repartitionById(num_tasks, partition_id)
    _partition_overwrite_writer(
        output_df.sortWithinPartitions(*partition_cols, "line_no").select(
            *partition_cols, "value"
        ),
        *partition_cols,
    ).text(path)
    return path


def publish_json(rows: DataFrame, folder: str, name: str, unit: str) -> str:
    """Write strict JSON partitioned by ``unit``, overwriting only the partitions present in ``rows``.

    Intended for a small number of documents per partition.
    """
    path = join_path(folder, name)
    repartitioned_df = rows.repartition(task_count(rows.sparkSession), unit)
    output_df = sanitize_json_values(repartitioned_df).withColumn(
        unit_folder(unit), col(unit)
    )
    _partition_overwrite_writer(output_df, unit).json(path, ignoreNullFields=False)
    return path


def publish_quarantine(rejected_df: DataFrame, units_df: DataFrame, folder: str) -> str:
    """Write rejected rows as JSON Lines for each partition value in the single-column ``units_df``.

    Every partition also gets an empty line, which JSON readers skip. This overwrites previously
    quarantined rows even when the partition has no rejected rows in the current run.
    """
    (unit,) = units_df.columns
    path = join_path(folder, "quarantine")
    lines_df = rejected_df.select(unit, to_json(struct("*"))).union(
        units_df.select(unit, lit(""))
    )
    _partition_overwrite_writer(
        repartition_for_write(lines_df, [unit]).toDF(unit_folder(unit), "value"), unit
    ).text(path)
    return path


def unit_folder(unit: str) -> str:
    """Return the partition column name for ``unit``, e.g. ``batch`` for ``batch_id``.

    Partitioning under a different name keeps the original column in the data files.
    """
    return unit.removesuffix("_id")


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV written by this module, failing on any header or value that does not match the schema."""
    require_path(spark, path)
    # With a null sentinel that never occurs in the data, empty fields are null and quoted ones are "".
    reader = spark.read.schema(schema).options(**_LOSSLESS_CSV, nullValue="￾")
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def read_json_output(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    require_path(spark, path)
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def sanitize_json_values(rows: DataFrame) -> DataFrame:
    """Recursively replace NaN and infinite doubles with null, since JSON cannot represent them."""
    return rows.select(
        *(
            _nullify_non_finite(col(quoted(f.name)), f.dataType).alias(f.name)
            for f in rows.schema
        )
    )


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    if "double" not in data_type.simpleString():
        return value
    if isinstance(data_type, DoubleType):
        return finite_or_null(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _nullify_non_finite(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, item: _nullify_non_finite(item, data_type.valueType)
        )
    fields = [
        _nullify_non_finite(value[f.name], f.dataType).alias(f.name) for f in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def _partition_overwrite_writer(
    rows: DataFrame, *partition_cols: str
) -> DataFrameWriter:
    writer = rows.write.partitionBy(*map(unit_folder, partition_cols))
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
