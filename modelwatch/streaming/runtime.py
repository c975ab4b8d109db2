"""Two shared streaming sinks. Both are idempotent when a micro-batch is replayed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelwatch import filesystem
from modelwatch.filesystem import join_path
from modelwatch.scaling.scratch import materialize
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.sinks import write_parquet
from modelwatch.sources.tables import empty_table


class RunningAggregateTable:
    """A persisted aggregate of a stream, updated incrementally with each micro-batch.

    A streaming aggregation would have to keep every group in state indefinitely, or drop late rows.
    Here the table is the only state, so inactive groups use no memory and late rows are always
    counted. A replayed micro-batch is a no-op because its revision has already been written.

    ``partial_aggs`` are aggregate expressions over ``stream_df``'s schema. Partial results are summed,
    unless ``merge_funcs`` specifies another aggregate function for that column. ``derived_columns``
    are computed from the merged aggregates.
    """

    def __init__(
        self,
        path: str,
        stream_df: DataFrame,
        key: Sequence[str],
        partial_aggs: Sequence[Column],
        derived_columns: Mapping[str, Column],
        merge_funcs: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> None:
        self._key = list(key)
        self._parts = partial_aggs
        self._derived = dict(derived_columns)
        aggregated_df = stream_df.groupBy(*key).agg(*partial_aggs)
        self._merged = [
            (merge_funcs or {}).get(name, F.sum)(name).alias(name)
            for name in aggregated_df.columns[len(key) :]
        ]
        empty_df = empty_table(
            stream_df.sparkSession,
            dict(aggregated_df.withColumns(self._derived).dtypes),
        )
        self._table = KeyedTable(path, key, empty_df)

    def fold(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        batch_agg_df = materialize(batch_df.groupBy(*self._key).agg(*self._parts))
        previous_df = self._table.read(before=micro_batch_id).join(
            batch_agg_df, self._key, "left_semi"
        )
        merged_df = (
            batch_agg_df.union(previous_df.select(*batch_agg_df.columns))
            .groupBy(*self._key)
            .agg(*self._merged)
        )
        self._table.upsert(merged_df.withColumns(self._derived), micro_batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


@dataclass(frozen=True)
class MicroBatchLog:
    """A Parquet table partitioned by micro-batch. A replay overwrites its own partition."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()

    def append(self, batch_df: DataFrame, micro_batch_id: int) -> DataFrame:
        """Write one micro-batch and return a DataFrame that scans only the written rows."""
        selected_df = batch_df.select(*self.columns)
        return write_parquet(
            selected_df, self.path, f"delivery={micro_batch_id}", self.partition_by
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those whose micro-batch ID is less than ``before``."""
        df = self.with_deliveries()
        return (df if before is None else df.filter(col("delivery") < before)).select(
            *self.columns
        )

    def with_deliveries(self) -> DataFrame:
        """Return all rows with their micro-batch ID in the ``delivery`` column."""
        empty_df = empty_table(self.spark, {**self.columns, "delivery": "bigint"})
        if not filesystem.exists(self.spark, self.path):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(self.path)
