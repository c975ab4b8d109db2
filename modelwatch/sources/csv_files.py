"""Read a directory of CSV files with different headers as a single DataFrame.

Spark's CSV reader applies one header to all files. This module instead extracts each file's header in
one scan, then joins the lines to their file's column positions. The query plan is the same
regardless of the number of distinct headers.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    trim,
    when,
)

from modelwatch import columns
from modelwatch.columns import BROKEN_LINE, resolve_column_names
from modelwatch.functions.csv_text import field_count, split_fields
from modelwatch.functions.values import prevent_filter_pushdown, quoted
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.scratch import materialize
from modelwatch.sources.listing import reader_with_base_path

log = logging.getLogger(__name__)

# Pickle the module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(columns)


def scan_csv(
    spark: SparkSession,
    path: str,
    declared: Sequence[str],
    *,
    keep_broken: bool = False,
    only: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files into a DataFrame with a string column for every name found in any header.

    Names are resolved per file by ``resolve_column_names``. Empty or missing fields become null.
    A line with more fields than its header raises an error, and a repeated header is skipped with a
    warning. With ``keep_broken``, both are instead returned as rows of nulls with the raw text in
    ``BROKEN_LINE``, a column that is only added when such rows exist.
    ``only`` optionally restricts the scan to the given files.
    """
    raw_df = (
        reader_with_base_path(spark, path).text(list(only))
        if only
        else spark.read.text(path)
    )
    partition_cols = raw_df.columns[1:]
    line = col("value")
    lines_df = raw_df.select(
        "*", col("_metadata.file_path").alias("_path"), "_metadata.file_block_start"
    )
    lines_df = lines_df.filter(trim(line) != "")
    headers_df = materialize(_extract_headers(lines_df, declared))
    malformed_file, header_may_repeat = headers_df.agg(
        F.min("_broken"), bool_or("_may_repeat")
    ).first()
    if malformed_file and not keep_broken:
        raise ValueError(
            f"{malformed_file} has a line with more fields than its header"
        )

    names = [
        name
        for name in _collect_column_names(headers_df)
        if name.lower() not in map(str.lower, partition_cols)
    ]
    file_cols = transform("_columns", lambda name: lower(name))
    output_cols = lit(names).cast("array<string>")
    positions = transform(
        output_cols, lambda name: array_position(file_cols, lower(name)).cast("int") - 1
    )
    layouts_df = headers_df.select(
        "_path",
        "_header_text",
        size("_columns").alias("_width"),
        positions.alias("_places"),
    )
    joined_df = lookup_join(lines_df, layouts_df, ["_path"])
    is_header = line == col("_header_text")
    select_exprs = [
        f"IF(size(_fields) <= _width, nullif(get(_fields, _places[{index}]), ''), NULL) AS {quoted(name)}"
        for index, name in enumerate(names)
    ]
    if malformed_file:
        select_exprs.append(f"IF(size(_fields) > _width, value, NULL) AS {BROKEN_LINE}")
    parsed_df = joined_df.filter(~is_header).withColumn(
        "_fields", prevent_filter_pushdown(split_fields(line))
    )
    records_df = parsed_df.selectExpr(*select_exprs, *map(quoted, partition_cols))

    if header_may_repeat:
        repeated_headers_df = materialize(
            _extract_repeated_headers(joined_df.filter(is_header), partition_cols)
        )
        if count := repeated_headers_df.count():
            log.warning("%d lines in %s repeat the header of their file", count, path)
            if keep_broken:
                return records_df.unionByName(
                    repeated_headers_df, allowMissingColumns=True
                )
    return records_df


def _extract_headers(lines_df: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Return each file's header, its resolved ``_columns``, and whether any line has extra fields.

    Lines are counted by prefix to set ``_may_repeat``, so the scan for repeated headers can be
    skipped when no other line shares its header's prefix.
    """

    @arrow_udf("array<string>")
    def resolve_headers(headers: pa.Array) -> pa.Array:
        return pa.array(
            [resolve_column_names(names, declared) for names in headers.to_pylist()],
            pa.list_(pa.string()),
        )

    # A string aggregation buffer forces a sort-based aggregate unless a collect_* function is used.
    field_counts = collect_set(field_count(col("value")))
    first_line = min_by(struct("_order", "value"), "_order")
    return (
        lines_df.withColumn(
            "_order", struct("file_block_start", monotonically_increasing_id())
        )
        .groupBy("_path", regexp_extract("value", "^[^0-9+-]{0,2}", 0))
        .agg(
            first_line.alias("first"),
            F.count("*").alias("alike"),
            array_max(field_counts).alias("widest"),
        )
        .groupBy("_path")
        .agg(
            F.min("first")["value"].alias("_header_text"),
            (min_by("alike", "first") > 1).alias("_may_repeat"),
            F.max("widest").alias("_widest"),
        )
        .withColumn("_columns", resolve_headers(split_fields(col("_header_text"))))
        .withColumn("_broken", when(col("_widest") > size("_columns"), col("_path")))
    )


def _collect_column_names(headers_df: DataFrame) -> list[str]:
    """Return all column names, deduplicated case-insensitively and ordered by earliest header position."""
    names_df = headers_df.select(posexplode("_columns").alias("place", "name")).filter(
        col("name") != ""
    )
    earliest_df = names_df.groupBy(lower("name")).agg(
        F.min(struct("place", "name")).alias("earliest")
    )
    return [name for _, name in sorted(earliest_df.select("earliest.*").collect())]


def _extract_repeated_headers(
    headers_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    quoted_cols = [quoted(name) for name in partition_cols]
    counts_df = headers_df.groupBy("_path", "value", *quoted_cols).agg(
        F.count("*").cast("int").alias("_lines")
    )
    return counts_df.select(
        *quoted_cols,
        explode(array_repeat("value", col("_lines") - 1)).alias(BROKEN_LINE),
    )
