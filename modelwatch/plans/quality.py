"""Data quality queries: missing values, row counts, batch statistics and feature profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelwatch.columns import FEATURES, LABEL, MODEL, VERSION
from modelwatch.functions.periods import with_week_start
from modelwatch.operators import profiles, quality
from modelwatch.sources.schemas import BATCHES, HOLDOUT, SCORED, TRAIN
from modelwatch.sources.tables import load


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and in total for each of the four transaction tables."""
    report_dfs = (
        quality.missing_values(load(spark, data_dir, table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (TRAIN, HOLDOUT, BATCHES, SCORED)
    )
    return reduce(DataFrame.union, report_dfs)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sizes and fraud rates for the training data, the test sets, and both combined."""
    train_df = load(spark, data_dir, TRAIN).select(lit("train").alias("split"), LABEL)
    test_df = load(spark, data_dir, HOLDOUT).select(lit("test").alias("split"), LABEL)
    return quality.split_summary(train_df.union(test_df))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scored batch's size, predicted fraud rate, serving version and label availability."""
    return quality.batch_summary(
        load(spark, data_dir, SCORED), ["batch_id", MODEL, VERSION]
    )


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics and missing value counts for each scored batch and its model's baseline."""
    scored_df = load(spark, data_dir, SCORED)
    baseline_df = load(spark, data_dir, HOLDOUT)
    return quality.monitoring_summary(scored_df, baseline_df, [MODEL], ["batch_id"])


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics and exact quartiles per model, for baseline and production data."""
    return profiles.describe_features(
        _load_baseline_and_current(spark, data_dir), ["side", MODEL]
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature quartiles and tail quantiles per model, for baseline and production data."""
    return profiles.approximate_quantiles(
        _load_baseline_and_current(spark, data_dir), ["side", MODEL]
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of fraud probabilities per model and week."""
    weekly_df = with_week_start(load(spark, data_dir, SCORED))
    return profiles.probability_histogram(weekly_df, [MODEL, "week_start"])


def _load_baseline_and_current(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline_df, current_df = (
        load(spark, data_dir, table, spread=True).select(
            lit(side).alias("side"), MODEL, *FEATURES
        )
        for side, table in (("baseline", HOLDOUT), ("current", SCORED))
    )
    return baseline_df.union(current_df)
