"""Data quality checks: missing values, row validation, and dataset and scored batch summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from modelwatch.columns import BROKEN_LINE, FEATURES, LABEL, PREDICTION, PROBABILITY
from modelwatch.functions.maps import struct_of
from modelwatch.functions.values import (
    all_finite,
    finite_or_null,
    is_binary,
    missing_cells,
    quoted,
)
from modelwatch.scaling.joins import lookup_join

ALL_COLUMNS = "*"
STATISTICS = (
    "row_count",
    "fraud_predictions",
    "fraud_percentage",
    "avg_fraud_probability",
    "missing_cells",
)


def missing_values(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column and in total (``ALL_COLUMNS``) in one scan."""
    return missing_value_report(df.agg(*missing_value_counts(df)), df.columns)


def missing_value_counts(df: DataFrame) -> list[Column]:
    """Build aggregates for ``row_count`` and the per-column missing value ``counts``.

    They can also be collected as observed metrics during another pass over the data.
    """
    count_exprs = [
        (
            f"count_if({quoted(name)} IS NULL OR isnan({quoted(name)}))"
            if data_type in ("double", "float")
            else f"count_if({quoted(name)} IS NULL)"
        )
        for name, data_type in df.dtypes
    ]
    return [
        F.count("*").alias("row_count"),
        F.expr(f"array({', '.join(count_exprs)})").alias("counts"),
    ]


def missing_value_report(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the single ``missing_value_counts`` row into one row per column, plus an ``ALL_COLUMNS`` total."""
    total_missing = aggregate(
        "counts", lit(0).cast("long"), lambda total, count: total + count
    )
    counts_by_column = map_from_arrays(
        lit([*columns, ALL_COLUMNS]), array_append("counts", total_missing)
    )
    exploded = counts.select(
        explode(counts_by_column).alias("column_name", "missing_count"), "row_count"
    )
    status = when(col("missing_count") > 0, "warning").otherwise("passed")
    return exploded.select(
        "column_name", "row_count", "missing_count", status.alias("status")
    )


def checksums(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row of counts and sums for reconciling two copies of a dataset."""
    abs_exprs = [f"abs({quoted(name)})" for name in features]
    infinite_count = " + ".join(
        f"IF({expr} = double('inf'), 1, 0)" for expr in abs_exprs
    )
    finite_sum = " + ".join(
        f"IF({expr} < double('inf'), {expr}, 0)" for expr in abs_exprs
    )
    return df.agg(
        F.count("*").alias("row_count"),
        count_if(col(LABEL) == 1).alias("fraud_count"),
        F.sum(missing_cells(features)).alias("missing_cells"),
        F.sum(F.expr(infinite_count)).alias("infinite_cells"),
        F.sum(F.expr(finite_sum)).alias("abs_sum"),
    ).fillna(0)


def label_error() -> Column:
    """Return null if the label is 0 or 1, otherwise 'invalid_label'."""
    return when(~coalesce(is_binary(LABEL), lit(False)), "invalid_label")


def feature_error(features: Sequence[str] = FEATURES) -> Column:
    """Return 'unusable_features' if any feature is null, NaN or infinite, otherwise null."""
    return when(~all_finite(features), "unusable_features")


def training_row_error(features: Sequence[str] = FEATURES) -> Column:
    """Return the reason a row is invalid for training and testing, or null. Values are never imputed."""
    return coalesce(label_error(), feature_error(features))


def broken_line_or_error(df: DataFrame, error: Column) -> Column:
    """Return 'broken_line' for rows that represent an overlong CSV line, otherwise ``error``."""
    if BROKEN_LINE not in df.columns:
        return error
    return when(col(BROKEN_LINE).isNotNull(), "broken_line").otherwise(error)


def usable_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the rows that have a valid label and finite features."""
    return df.filter(is_binary(LABEL) & all_finite(features))


def split_size(
    name: str, in_split: Column, features: Sequence[str] = FEATURES
) -> Column:
    """Build an aggregate of a split's row, fraud and feature counts, even if the split is empty."""
    return struct_of(
        {
            "split": name,
            "row_count": count_if(in_split),
            "fraud_count": count_if(in_split & (col(LABEL) == 1)),
            "feature_count": lit(len(features)).cast("long"),
        }
    )


def split_summary(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the size and fraud rate of the 'train' and 'test' splits and the full dataset ('all')."""
    split_aggs = [
        split_size(name, col("split") == name, features) for name in ("train", "test")
    ]
    counts = df.agg(
        array(*split_aggs, split_size("all", lit(True), features)).alias("sizes")
    )
    fraud_rate = try_divide("fraud_count", "row_count").alias("fraud_rate")
    exploded = counts.select(inline("sizes"))
    return exploded.select(
        "split", "row_count", "feature_count", "fraud_count", fraud_rate
    )


def fraud_flag_aggregates() -> list[Column]:
    """Build aggregates for the scored row count and the count and percentage flagged as fraud."""
    scored_count = count_if(is_binary(PREDICTION))
    flagged_count = count_if(col(PREDICTION) == 1)
    return [
        scored_count.alias("scored_rows"),
        flagged_count.alias("fraud_predictions"),
        try_divide(100 * flagged_count, scored_count).alias("fraud_percentage"),
    ]


def batch_summary(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report each batch's size, flagged count and percentage, and whether any row has a valid label."""
    return scored.groupBy(*by).agg(
        F.count("*").alias("batch_size"),
        *fraud_flag_aggregates(),
        (count_if(is_binary(LABEL)) > 0).alias("has_ground_truth"),
    )


def scoring_statistics(
    scored: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row, prediction and probability statistics, and count missing values in ``columns``."""
    return (
        scored.groupBy(*by)
        .agg(*scoring_sums(columns))
        .withColumns(scoring_rates())
        .select(*by, *STATISTICS)
    )


def scoring_sums(columns: Sequence[str]) -> list[Column]:
    """Build the aggregates for ``scoring_statistics``. They are additive across batches."""
    probability = finite_or_null(col(PROBABILITY))
    return [
        F.count("*").alias("row_count"),
        count_if(is_binary(PREDICTION)).alias("scored_rows"),
        count_if(col(PREDICTION) == 1).alias("fraud_predictions"),
        F.count(probability).alias("probability_count"),
        F.sum(probability).alias("probability_sum"),
        F.sum(missing_cells(columns)).alias("missing_cells"),
    ]


def scoring_rates() -> dict[str, Column]:
    """Return the ratio statistics derived from ``scoring_sums``."""
    return {
        "fraud_percentage": try_divide(100 * col("fraud_predictions"), "scored_rows"),
        "avg_fraud_probability": try_divide("probability_sum", "probability_count"),
    }


def monitoring_summary(
    scored: DataFrame,
    baseline: DataFrame,
    by: Sequence[str],
    period_cols: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute scoring statistics per group and period, joined to the group's baseline statistics."""
    checked_cols = [*features, LABEL, PREDICTION, PROBABILITY]
    current_stats = scoring_statistics(
        scored, [*period_cols, *by], checked_cols
    ).withColumnsRenamed({"row_count": "batch_rows", "missing_cells": "batch_missing"})
    baseline_stats = baseline.groupBy(*by).agg(
        F.count("*").alias("baseline_rows"),
        (count_if(col(LABEL) == 1) / F.count("*")).alias("baseline_fraud_rate"),
        F.sum(missing_cells(features)).alias("baseline_missing"),
    )
    return lookup_join(current_stats, baseline_stats, by, "left").fillna(
        0, ["baseline_rows", "baseline_missing"]
    )
