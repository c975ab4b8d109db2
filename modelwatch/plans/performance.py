"""Classification performance of the served models, computed from the scored transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size, sort_array

from modelwatch.columns import ALL_METRICS, MODEL, VERSION
from modelwatch.functions.periods import with_week_start
from modelwatch.functions.scores import class_support
from modelwatch.operators import gates, metrics, votes
from modelwatch.sources.schemas import POLICIES, SCORED
from modelwatch.sources.tables import load


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per served version, including zero-count cells."""
    return metrics.confusion_matrix(load(spark, data_dir, SCORED), [MODEL, VERSION])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per served version."""
    return metrics.binary_metrics(load(spark, data_dir, SCORED), [MODEL, VERSION])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per served version."""
    return metrics.roc_auc(load(spark, data_dir, SCORED), [MODEL, VERSION])


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC per model and week, for frequent checks."""
    weekly_df = with_week_start(load(spark, data_dir, SCORED))
    return metrics.approximate_roc_auc(weekly_df, [MODEL, "week_start"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics, accuracy, and macro and weighted averages for each labelled batch."""
    return metrics.classification_report(load(spark, data_dir, SCORED), ["batch_id"])


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per served version and class."""
    return metrics.prediction_counts(load(spark, data_dir, SCORED), [MODEL, VERSION])


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics at every probability cutoff, and flag the cutoffs that pass the gate."""
    metrics_df = metrics.cutoff_sweep(load(spark, data_dir, SCORED), [MODEL])
    return metrics_df.withColumn("passed", gates.passes_gate())


def merchant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics and the gate result per merchant, to find underperforming segments."""
    scored_df = load(spark, data_dir, SCORED).filter(col("merchant_id").isNotNull())
    return metrics.all_metrics(scored_df, ["merchant_id"]).select(
        "merchant_id",
        "row_count",
        class_support(1).alias("fraud_count"),
        *ALL_METRICS,
        gates.passes_gate().alias("passed"),
    )


def shadow_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shadow challenger with the serving version on the same labelled traffic."""
    return votes.shadow_comparison(load(spark, data_dir, SCORED), [MODEL, VERSION])


def weekly_gate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's weekly live metrics against every gate policy."""
    group_cols = [MODEL, "week_start"]
    metrics_df = metrics.all_metrics(
        with_week_start(load(spark, data_dir, SCORED)), group_cols
    )
    rounded_metrics = {name: F.round(name, 9) for name in ALL_METRICS}
    failed_metrics = sort_array(gates.failed_metrics(rounded_metrics, col("minimums")))
    results_df = gates.cross_join_policies(
        metrics_df, load(spark, data_dir, POLICIES)
    ).withColumns(
        {
            "failed_metrics": array_join(failed_metrics, ","),
            "passed": size(failed_metrics) == 0,
        }
    )
    return results_df.select(
        *group_cols, "policy_name", "row_count", "failed_metrics", "passed"
    )
