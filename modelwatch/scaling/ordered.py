"""Running totals, row numbers and trailing windows for groups too large for one task.

A Spark window sends an entire group to one task. To avoid that skew, large groups are first
range-partitioned into slices by sort key. Each slice is windowed separately and then offset by the
totals of the preceding slices. Slice boundaries are sampled, but they only affect load balancing,
never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.scratch import materialize
from modelwatch.session import min_slice_rows, task_count

SAMPLES_PER_SLICE = 32

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8


def running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Add a running sum ``<weight>_upto`` per weight column, including the current row and its ties.

    Rows that tie on ``order`` land in the same slice, so pre-aggregate duplicate values to avoid skew.
    """
    if not by:
        # A materialized constant key allows a hash join on slices. With no key, it would be a nested loop join.
        return running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order, weight_cols
        ).drop("_all")
    spark = df.sparkSession
    df = materialize(df)
    group_sizes = df.groupBy(*by).agg(F.count("*").alias("_size"))
    total_rows, max_group_rows = (
        size or 0 for size in group_sizes.agg(F.sum("_size"), F.max("_size")).first()
    )
    slice_rows = max(
        min_slice_rows(spark),
        math.ceil(total_rows / _SLICES_PER_TASK / task_count(spark)),
    )
    if max_group_rows <= 2 * slice_rows:
        return df.withColumns(
            _sums(weight_cols, Window.partitionBy(*by).orderBy(*order))
        )
    return _sliced_running_totals(df, by, order, weight_cols, slice_rows)


def numbered(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending order. Ties are broken arbitrarily."""
    with_tiebreaker = df.withColumns(
        {"_tie": monotonically_increasing_id(), "_row": lit(1)}
    )
    numbered_df = running_totals(with_tiebreaker, by, [*order, "_tie"], ["_row"])
    return numbered_df.withColumnRenamed("_row_upto", output_col).drop("_tie", "_row")


def with_previous_values(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, count: int
) -> DataFrame:
    """Add ``previous``, the non-null ``value``s of the preceding ``count`` rows, oldest first.

    Groups are split into blocks of consecutive rows. Each block overlaps the end of the previous
    one, so no window spans more than one block.
    """
    block_size = max(count, min_slice_rows(df.sparkSession))
    row_number = col("_place")
    primary_block = floor((row_number - 1) / block_size)
    blocks = sequence(primary_block, floor((row_number - 1 + count) / block_size))
    trailing_window = (
        Window.partitionBy(*by, "_block").orderBy(row_number).rowsBetween(-count, -1)
    )
    return (
        numbered(df, by, order, "_place")
        .withColumn("_block", explode(blocks))
        .withColumn("previous", collect_list(value).over(trailing_window))
        .filter(col("_block") == primary_block)
        .drop("_place", "_block")
    )


def compute_slice_boundaries(
    sample_df: DataFrame, by: Sequence[str], order: Sequence[str], step: int
) -> DataFrame:
    """Collect every ``step``-th sampled row per group into ``_cuts``, omitting groups with fewer rows.

    With ``step`` sampled rows per slice, the sample size scales with the slice count, not the row count.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    boundaries = sample_df.withColumn("_rank", rank).filter(col("_rank") % step == 0)
    return boundaries.groupBy(*by).agg(
        sort_array(collect_list(struct(*order))).alias("_cuts")
    )


def count_below(
    df: DataFrame,
    array_col: str,
    value: Column,
    output_col: str,
    max_length: int,
    *,
    or_equal: bool = False,
) -> DataFrame:
    """Add ``output_col``, the number of elements less than ``value`` in the ascending ``array_col``.

    Uses a binary search unrolled for arrays of up to ``max_length`` elements. This supports codegen,
    whereas ``filter`` would run an interpreted comparison per element. Only filter on the result
    through ``prevent_filter_pushdown``: a pushed-down predicate would double in size at every step.
    """
    position = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        probe = get(array_col, position + (2**power - 1))
        is_below = probe <= value if or_equal else probe < value
        df = df.withColumn(output_col, position + when(is_below, 2**power).otherwise(0))
    return df


def _sliced_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weight_cols: Sequence[str],
    slice_rows: int,
) -> DataFrame:
    step = min(slice_rows, SAMPLES_PER_SLICE)
    sample_df = df.select(*by, *order).sample(step / slice_rows, seed=0)
    boundaries = LookupTable(compute_slice_boundaries(sample_df, by, order, step))
    max_boundaries = boundaries.rows.agg(F.max(F.size("_cuts"))).first()[0] or 0

    def assign_slices(how: str) -> DataFrame:
        with_boundaries = boundaries.attach(df, by, how)
        return count_below(
            with_boundaries, "_cuts", struct(*order), "_slice", max_boundaries
        ).drop("_cuts")

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        assign_slices("inner")
        .groupBy(*by, "_slice")
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
        .withColumns(_sums(weight_cols, preceding_window))
        .drop(*weight_cols)
    )
    slice_sums = _sums(weight_cols, Window.partitionBy(*by, "_slice").orderBy(*order))
    totals = {
        name: coalesce(name, lit(0)) + slice_sum
        for name, slice_sum in slice_sums.items()
    }
    with_offsets = lookup_join(assign_slices("left"), offsets, [*by, "_slice"], "left")
    return with_offsets.withColumns(totals).drop("_slice")


def _sums(weight_cols: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {f"{name}_upto": F.sum(name).over(window) for name in weight_cols}
