"""Read a directory of text and binary files as numbered lines for the upload processing jobs.

Each Parquet file is converted to a header and one CSV line per row. Numbers keep their exact
values, arrays and structs are serialized as JSON, and line breaks within a field are escaped as
``\\n``. This lets a single query plan handle any mix of columns and types.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    row_number,
    sort_array,
    transform,
)

from modelwatch.columns import DEFAULT_MODEL, MODEL
from modelwatch.functions.csv_text import format_cell, join_fields
from modelwatch.functions.values import quoted
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.scratch import materialize
from modelwatch.sources.file_tasks import PARQUET, TEXT, UNREADABLE
from modelwatch.sources.listing import list_files, collect_path_patterns
from modelwatch.sources.parquet_files import (
    FileGroup,
    group_files_by_schema,
    read_footers,
)
from modelwatch.sources.schemas import UPLOAD_LINES
from modelwatch.sources.tables import empty_table
from modelwatch.sources.uploads import (
    file_attributes,
    read_lines,
    read_uploads,
    upload_roots,
)

_UNREADABLE_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    MODEL: "string",
    "problem": "string",
}


@dataclass(frozen=True)
class BatchReadResult:
    """The ``lines`` of all readable files, plus the ``unreadable`` files with their error in ``problem``."""

    lines: DataFrame
    unreadable: DataFrame


def read_batches(
    spark: SparkSession,
    path: str,
    model_name: str = DEFAULT_MODEL,
    *,
    lines_table: bool = False,
) -> BatchReadResult:
    """Read files like ``read_uploads``, also accepting Parquet files detected by content, not by name."""
    if lines_table:
        return BatchReadResult(
            read_uploads(spark, path, lines_table=True),
            empty_table(spark, _UNREADABLE_SCHEMA),
        )
    roots = upload_roots(spark, path)
    file_type = col("kind")
    files = read_footers(list_files(spark, roots)).withColumns(
        file_attributes(model_name)
    )
    unreadable = files.filter(file_type == UNREADABLE).select(*_UNREADABLE_SCHEMA)
    if files.filter(file_type != TEXT).isEmpty():
        return BatchReadResult(read_lines(spark, roots, model_name), unreadable)
    text = read_lines(
        spark, collect_path_patterns(files.filter(file_type == TEXT)), model_name
    )
    return BatchReadResult(
        text.unionByName(
            materialize(_parquet_to_csv_lines(files.filter(file_type == PARQUET)))
        ),
        unreadable,
    )


def _parquet_to_csv_lines(footers: DataFrame) -> DataFrame:
    """Concatenate each upload's part files as CSV lines, using the union of their columns as the header."""
    part_window = Window.partitionBy("file_id").orderBy("path")
    column_lists = sort_array(collect_set("names").over(Window.partitionBy("file_id")))
    part_files = materialize(
        footers.withColumns(
            {
                "header": array_distinct(flatten(column_lists)),
                "part_no": row_number().over(part_window),
                "first_line": F.sum("row_count").over(part_window)
                - col("row_count")
                + 2,
            }
        )
    )
    header_cols = {
        "line_no": lit(1).cast("long"),
        "line_text": _to_csv_line(col("header")),
    }
    line_dfs = [part_files.filter(col("part_no") == 1).withColumns(header_cols)]
    line_dfs += [
        _read_record_lines(group, part_files)
        for group in group_files_by_schema(part_files)
    ]
    return reduce(
        DataFrame.union, (df.select(*UPLOAD_LINES.columns) for df in line_dfs)
    )


def _read_record_lines(group: FileGroup, part_files: DataFrame) -> DataFrame:
    df = group.scan(part_files.sparkSession.read.option("recursiveFileLookup", True))
    cells = array(
        *(
            format_cell(col(quoted(column.name)), column.dataType)
            for column in df.schema
        )
    )
    formatted_df = df.select(
        col("_metadata.file_path").alias("path"),
        "_metadata.row_index",
        cells.alias("cells"),
    )
    source_cols = lit(df.columns)
    col_indices = transform(
        "header", lambda name: array_position(source_cols, lower(name)).cast("int") - 1
    )
    file_metadata = part_files.select(
        "path", *file_attributes(), "first_line", col_indices.alias("places")
    )
    fields = transform("places", lambda idx: coalesce(get("cells", idx), lit("")))
    return lookup_join(formatted_df, file_metadata, ["path"]).withColumns(
        {
            "line_no": col("first_line") + col("row_index"),
            "line_text": _to_csv_line(fields),
        }
    )


def _to_csv_line(fields: Column) -> Column:
    """Format ``fields`` as a CSV line. A single empty field is quoted, since a blank line is not a record."""
    line = regexp_replace(join_fields(fields), r"\r\n?|\n", r"\\n")
    return regexp_replace(line, r"\A\z", '""')
