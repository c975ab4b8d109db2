"""Skew-aware joins and repartitioning."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from modelwatch.filesystem import read_parquet_stats
from modelwatch.scaling.scratch import materialize
from modelwatch.session import max_broadcast_bytes, min_slice_rows, task_count

# Per-row overhead of a broadcast hash table, which dominates the size of a narrow table.
_HASH_ENTRY_BYTES = 80
# Upper bounds on the JSON size of one value (excluding its name and string data) and of one escaped byte.
_VALUE_BYTES, _ESCAPED_BYTES = 64, 6
# Above this many columns across all files, a Spark job is faster than reading the footers sequentially.
_FEW_CHUNKS = 128


class LookupTable:
    """The lookup side of a many-to-few join, materialized and sized once.

    A small table is broadcast, so the other side is never shuffled. Otherwise both sides are
    shuffled, with hot keys salted across tasks. Null keys match, as they do in ``groupBy``.
    Sizing needs no Spark job when the Parquet footers show that the table fits the broadcast limit.
    """

    def __init__(self, df: DataFrame) -> None:
        self.rows = materialize(df)
        max_bytes = max_broadcast_bytes(df.sparkSession)
        self.count, size_bytes = _estimate_size_from_footers(
            self.rows, max_bytes
        ) or _measure_size(self.rows)
        self.fits_broadcast = size_bytes <= max_bytes

    def attach(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) to this table, which must have at most one row if ``on`` is empty."""
        if not on and self.count > 1:
            raise ValueError(
                f"a lookup without keys would pair every row with {self.count} others"
            )
        if self.fits_broadcast or not on:
            return null_safe_join(df, broadcast(self.rows), on, how)
        return salted_join(df, self.rows, on, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. See ``LookupTable``."""
    return LookupTable(lookup_df).attach(df, on, how)


def unmaterialized_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, but compute ``lookup_df`` twice instead of materializing it.

    Use this when the result must outlive the scratch directory.
    """
    _, size_bytes = _measure_size(lookup_df)
    if size_bytes <= max_broadcast_bytes(df.sparkSession):
        return null_safe_join(df, broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``df`` to spread them across tasks.

    Finding the hot keys takes an extra pass over the join keys, so ``df`` should be a plain scan.
    """
    salt_count = _salt_count(df, on)
    salted_df = df.withColumn("_salt", _salt(df, salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions or lit(True), how
    )
    return joined_df.drop(*aliases.values())


def repartition_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for a partitioned write, sending most keys to one task and hot keys to several."""
    num_partitions = task_count(df.sparkSession)
    base_partition = pmod(xxhash64(*keys), lit(num_partitions))
    return df.repartitionById(
        num_partitions, (base_partition + _salt(df, _salt_count(df, keys))).cast("int")
    )


def _measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated broadcast size in bytes."""
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_ENTRY_BYTES
    row_count, size_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count, size_bytes or 0


def _estimate_size_from_footers(
    parquet_df: DataFrame, max_bytes: int
) -> tuple[int, int] | None:
    """Return a full Parquet table's row count and an upper bound on ``_measure_size``, from its footers.

    File sizes give no such bound, because dictionary encoding stores repeated strings only once.
    """
    files = parquet_df.inputFiles()
    if len(files) * len(parquet_df.columns) > _FEW_CHUNKS:
        return None
    file_stats = [read_parquet_stats(parquet_df.sparkSession, file) for file in files]
    if not file_stats or None in file_stats:
        return None
    row_count, value_count, string_bytes = map(sum, zip(*file_stats, strict=True))
    name_bytes = max(len(field.json()) for field in parquet_df.schema)
    size_bytes = (
        row_count * _HASH_ENTRY_BYTES
        + value_count * (name_bytes + _VALUE_BYTES)
        + string_bytes * _ESCAPED_BYTES
    )
    return (row_count, size_bytes) if size_bytes <= max_bytes else None


def _salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts for each key, targeting half an average task's rows per salt.

    Keys are counted in a fixed number of hash buckets, so the data collected to the driver scales
    with the number of tasks rather than the number of keys.
    """
    spark = df.sparkSession
    num_buckets = 8 * task_count(spark)
    bucket = pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().take(num_buckets))
    rows_per_salt = max(
        min_slice_rows(spark), sum(bucket_sizes.values()) / (2 * task_count(spark))
    )
    salt_counts = [
        math.ceil(bucket_sizes.get(bucket_id, 1) / rows_per_salt)
        for bucket_id in range(num_buckets)
    ]
    return from_json(lit(json.dumps(salt_counts)), "array<bigint>")[bucket]


def _salt(df: DataFrame, salt_count: Column) -> Column:
    """Return a salt independent of row order, so a retried task sends rows to the same partitions.

    Only integer columns, such as IDs, are hashed, so the others can still be pruned. Including the
    partition ID separates duplicate rows, which a content hash alone cannot do.
    """
    integer_cols = [
        df[index]
        for index, (_, dtype) in enumerate(df.dtypes)
        if dtype in ("int", "bigint")
    ]
    return pmod(xxhash64(spark_partition_id(), *integer_cols), salt_count)
