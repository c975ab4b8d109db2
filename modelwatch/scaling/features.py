"""Helpers for processing all feature columns in a single query plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, posexplode, sort_array, struct

from modelwatch.functions.values import finite_or_null, quoted
from modelwatch.scaling.joins import LookupTable

# A feature's index in the feature list, which is cheaper to group and shuffle than its name.
FEATURE_NO = "feature_no"


def union_baseline_and_current(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    period_cols: Sequence[str] = (),
) -> DataFrame:
    """Union baseline and current rows with an ``is_base`` flag. ``period_cols`` are null for the baseline."""
    columns = [quoted(name) for name in columns]
    return baseline_df.select(*columns, lit(True).alias("is_base")).unionByName(
        current_df.select(*columns, *period_cols, lit(False).alias("is_base")),
        allowMissingColumns=True,
    )


def feature_array(features: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot features into ``FEATURE_NO`` and ``value``, replacing non-finite values with null."""
    unpivoted_df = df.select(
        *id_cols, posexplode(feature_array(features)).alias(FEATURE_NO, "value")
    )
    return unpivoted_df.withColumn("value", finite_or_null(col("value")))


def feature_name(features: Sequence[str]) -> Column:
    """Return a ``feature`` column that maps ``FEATURE_NO`` to the feature name."""
    return lit(list(features))[col(FEATURE_NO)].alias("feature")


def aggregate_features(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    agg_exprs: Mapping[str, Column],
) -> LookupTable:
    """Compute each aggregate over ``value`` per group, as an array with one element per feature.

    Arrays let the results be joined once per row instead of once per feature value.
    """
    feature_stats_df = (
        unpivot_features(df, by, features)
        .groupBy(*by, FEATURE_NO)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    sorted_stats = sort_array(collect_list(struct(FEATURE_NO, *agg_exprs)))
    return LookupTable(
        feature_stats_df.groupBy(*by).agg(
            *(sorted_stats[name].alias(name) for name in agg_exprs)
        )
    )
