"""Store train and test splits as Parquet, with CSV copies for other tools and as a fallback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from modelwatch.columns import DRAW
from modelwatch.filesystem import join_path, exists
from modelwatch.sources.schemas import TRAIN
from modelwatch.sources.sinks import write_csv, write_parquet
from modelwatch.sources.tables import empty_table, read_first_usable

COPY_FORMATS = ("binary", "csv")


def save_splits(df: DataFrame, folder: str, within: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` partitioned by ``split``, overwriting existing splits, and return the saved data.

    ``within`` adds outer partition columns, for saving the splits of multiple models at once.
    """
    partition_cols = [*within, "split"]
    saved_df = write_parquet(df, folder, "binary", partition_cols)
    write_csv(saved_df, folder, "csv", partition_cols)
    return saved_df


@dataclass(frozen=True)
class IncrementalSplits:
    """Incremental ``save_splits`` with one partition per step. Rerunning a step overwrites its partition."""

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    within: Sequence[str] = ()

    def add(self, df: DataFrame, step: int) -> DataFrame:
        """Write the partition for ``step`` and return a DataFrame that reads only that partition."""
        partition_cols = [*self.within, "split"]
        parquet_dir, csv_dir = (join_path(fmt, f"step={step}") for fmt in COPY_FORMATS)
        saved_df = write_parquet(
            df.select(*self.columns), self.folder, parquet_dir, partition_cols
        )
        write_csv(saved_df, self.folder, csv_dir, partition_cols)
        return saved_df

    def read(self, before: int) -> DataFrame:
        """Read the rows from all steps prior to ``before``, including the ``step`` partition column."""
        path = join_path(self.folder, "binary")
        empty_df = empty_table(self.spark, {**self.columns, "step": "bigint"})
        if not exists(self.spark, path):
            return empty_df
        df = self.spark.read.schema(empty_df.schema).parquet(path)
        return df.filter(df["step"] < before)


def save_splits_with_metrics(
    df: DataFrame, folder: str, *metrics: Column
) -> dict[str, object]:
    """Save splits like ``save_splits`` and return aggregate metrics observed during the CSV write."""
    saved_df = write_parquet(df, folder, "binary", ["split"])
    observation = Observation()
    write_csv(saved_df.observe(observation, *metrics), folder, "csv", ["split"])
    return observation.get


def load_split(
    spark: SparkSession, folder: str, split: str, copies: Sequence[str] = COPY_FORMATS
) -> DataFrame:
    """Load a split from its first readable copy."""
    paths = [join_path(folder, fmt, f"split={split}") for fmt in copies]
    is_complete = all(
        exists(spark, join_path(folder, fmt, "_SUCCESS")) for fmt in copies
    )
    if is_complete and not any(exists(spark, path) for path in paths):
        return empty_table(spark, TRAIN.columns)
    df = read_first_usable(spark, paths, TRAIN)
    return df.withColumn(DRAW, df[DRAW].cast("long")) if DRAW in df.columns else df
