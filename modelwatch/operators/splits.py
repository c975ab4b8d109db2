"""Seeded, exact-size train/test splits and drift baseline selection.

``randomSplit`` and ``sampleBy`` give only approximate sizes, and their results depend on
partitioning. Here each row gets a seeded hash of its content, and the lowest hashes are held out.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from modelwatch.columns import DRAW, MODEL
from modelwatch.functions.values import quoted
from modelwatch.scaling.joins import LookupTable, null_safe_join, lookup_join
from modelwatch.scaling.ordered import numbered
from modelwatch.scaling.scratch import materialize
from modelwatch.session import block_rows, task_count
from modelwatch.settings import SplitSettings


def with_random_draw(
    df: DataFrame, seed: int, unique_key: Sequence[str] = ()
) -> DataFrame:
    """Add ``DRAW``, a pseudorandom hash that is independent of row order and partitioning.

    Duplicate rows get independent values. Distinguishing them requires a shuffle, which is skipped
    if a ``unique_key`` is given.
    """
    if unique_key:
        return df.withColumn(DRAW, xxhash64(lit(seed), *unique_key))
    spark = df.sparkSession
    copies = col("copies")
    chunk_start = col("first")
    chunk_size = block_rows(spark)
    row_structs = df.drop(DRAW).select(struct("*").alias("row"))
    row_counts = row_structs.groupBy("row").agg(count("*").alias("copies"))
    small_groups = row_counts.filter(copies <= chunk_size).withColumn("first", lit(0))
    large_group_chunks = (
        row_counts.filter(copies > chunk_size)
        .withColumn("first", explode(sequence(lit(0), copies - 1, lit(chunk_size))))
        .repartition(task_count(spark), "row", chunk_start)
    )
    copy_indices = sequence(chunk_start, least(chunk_start + chunk_size, copies) - 1)
    exploded = small_groups.union(large_group_chunks).withColumn(
        "copy", explode(copy_indices)
    )
    return exploded.select("row.*", xxhash64(lit(seed), "copy", "row").alias(DRAW))


def holdout_size(row_count: str, test_fraction: float) -> Column:
    """Compute ``ceil(test_fraction * row_count)`` in exact arithmetic, so 20% of 15 rows is 3, not 4."""
    fraction = Fraction(str(test_fraction))
    scaled_count = f"CAST({row_count} AS DECIMAL(19)) * {fraction.numerator} + {fraction.denominator - 1}"
    return expr(f"({scaled_count}) DIV {fraction.denominator}")


def split_rows(
    df: DataFrame,
    settings: SplitSettings = SplitSettings(),
    *,
    by: Sequence[str] = (),
    stratify: str | None = None,
    unique_key: Sequence[str] = (),
    keep_draw: bool = False,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'), holding out exactly the configured fraction of each group.

    ``stratify`` preserves that column's class proportions using the largest remainder method, with
    ties going to the lower class. A group in which any class has only one row then gets a null ``split``.
    ``keep_draw`` retains ``DRAW``, so a later fit can skip the shuffle needed to recompute it.

    To avoid a full sort, a histogram of ``DRAW`` locates the bucket containing the test cutoff, and
    only that bucket's rows (about the square root of the total) are ranked. Buckets are ranges of
    ``DRAW``, so the bucket count affects only load balancing and each group is split independently.
    """
    output_cols = [quoted(name) for name in df.drop(DRAW).columns] + [DRAW] * keep_draw
    hashed = materialize(
        with_random_draw(df, settings.seed, unique_key).withColumn("_all", lit(0))
    )
    by = list(by) or ["_all"]
    strata = [*by, stratify] if stratify else by
    bucket_bits = hashed.count().bit_length() // 2 + 1
    hashed = hashed.withColumn("_bucket", shiftright(DRAW, 64 - bucket_bits))

    histogram = hashed.groupBy(*strata, "_bucket").agg(count("*").alias("_rows"))
    stratum_sizes = histogram.groupBy(*strata).agg(F.sum("_rows").alias("_size"))
    quotas = _test_quotas(stratum_sizes, by, stratify, settings.test_share)
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*strata).orderBy("_bucket")
    )
    preceding_count = col("_through") - col("_rows")
    cutoffs = (
        null_safe_join(
            histogram.withColumn("_through", cumulative_count), quotas, strata, "inner"
        )
        .filter(
            greatest("_quota", lit(1)).between(preceding_count + 1, col("_through"))
        )
        .select(
            *strata,
            col("_bucket").alias("_edge"),
            (col("_quota") - preceding_count).alias("_take"),
        )
    )

    joined = lookup_join(hashed, cutoffs, strata, "left")
    on_boundary = col("_bucket").eqNullSafe(col("_edge"))
    rank = row_number().over(
        Window.partitionBy(*strata).orderBy(DRAW, *(unique_key or output_cols))
    )
    split_by_bucket = joined.filter(~on_boundary).select(
        *output_cols, _split_column(col("_bucket") < col("_edge"))
    )
    split_by_rank = joined.filter(on_boundary).select(
        *output_cols, _split_column(rank <= col("_take"))
    )
    return split_by_bucket.union(split_by_rank)


def select_baseline(
    scored: DataFrame,
    holdout: DataFrame,
    order: Sequence[str] = ("scored_at", "txn_id"),
    fallback_rows: int | None = None,
) -> DataFrame:
    """Return each scored model's drift baseline, with the holdout's columns and ``baseline_source``.

    A model without holdout rows falls back to the first half of its own scored rows, or to the
    first ``fallback_rows`` of them. A fallback baseline overlaps the data it is compared with,
    so it understates drift.
    """
    row_counts = scored.groupBy(MODEL).agg(count("*").alias("_size"))
    holdout_models = holdout.select(MODEL).distinct().withColumn("_tested", lit(True))
    model_lookup = LookupTable(row_counts.join(holdout_models, MODEL, "left"))
    matched_holdout = model_lookup.attach(holdout, [MODEL], "left_semi")

    common_cols = [name for name in holdout.columns if name in scored.columns]
    projected = scored.select(*map(quoted, dict.fromkeys([*common_cols, *order])))
    without_holdout = model_lookup.attach(projected, [MODEL]).filter(
        col("_tested").isNull()
    )
    row_limit = floor(col("_size") / 2) if fallback_rows is None else fallback_rows
    earliest_rows = numbered(without_holdout, [MODEL], order, "_place").filter(
        col("_place") <= row_limit
    )
    source = "first_half" if fallback_rows is None else "first_rows"
    fallback_baseline = earliest_rows.select(
        *map(quoted, common_cols), lit(source).alias("baseline_source")
    )
    holdout_baseline = matched_holdout.withColumn("baseline_source", lit("holdout"))
    return holdout_baseline.unionByName(fallback_baseline, allowMissingColumns=True)


def _test_quotas(
    stratum_sizes: DataFrame,
    by: Sequence[str],
    stratify: str | None,
    test_fraction: float,
) -> DataFrame:
    """Add ``_quota``, the test row count per stratum, and drop groups that cannot be split."""
    if stratify is None:
        return stratum_sizes.withColumn("_quota", holdout_size("_size", test_fraction))
    group_window = Window.partitionBy(*by)
    numerator = "CAST(_size AS DECIMAL(18)) * CAST(_train AS DECIMAL(18))"
    base_train_size = expr(f"({numerator}) DIV _total")
    remainder = expr(f"({numerator}) % _total")
    unallocated = col("_train") - F.sum(base_train_size).over(group_window)
    gets_extra_row = (
        row_number().over(group_window.orderBy(remainder.desc(), stratify))
        <= unallocated
    )
    return (
        stratum_sizes.withColumn("_total", F.sum("_size").over(group_window))
        .withColumn("_smallest", F.min("_size").over(group_window))
        .filter(col("_smallest") > 1)
        .withColumn("_train", col("_total") - holdout_size("_total", test_fraction))
        .withColumn(
            "_quota", col("_size") - base_train_size - gets_extra_row.cast("int")
        )
    )


def _split_column(is_test: Column) -> Column:
    return when(is_test, "test").when(~is_test, "train").alias("split")
