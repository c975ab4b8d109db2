"""Queries that track model metrics over time and detect when retraining is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, nvl2

from modelwatch.columns import CORE_METRICS, MODEL
from modelwatch.functions.maps import columns_as_map
from modelwatch.functions.periods import with_week_start
from modelwatch.jobs.monitoring import run_metric_recording
from modelwatch.operators import history
from modelwatch.operators.metrics import binary_metrics
from modelwatch.scaling.scratch import scratch_path
from modelwatch.settings import DegradationRules
from modelwatch.sources.schemas import HISTORY, REGISTRY, SCORED
from modelwatch.sources.tables import load, table_paths


def metric_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric history with one record appended per model version and scoring day."""
    scored_path, history_path = table_paths(data_dir, SCORED, HISTORY)
    return run_metric_recording(
        spark, scored_path, scratch_path(spark, "history"), history_path
    )


def metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recorded metric with its mean over the model's previous five records."""
    exploded_changes = _load_history_with_verdicts(spark, data_dir).select(
        "record_id", MODEL, explode("changes").alias("metric", "change")
    )
    return exploded_changes.select("record_id", "metric", MODEL, "change.*")


def degradation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each history record shows enough degradation to retrain, and why."""
    return _load_history_with_verdicts(spark, data_dir).select(
        "record_id",
        MODEL,
        "primary_change",
        "mean_change",
        "max_degradation",
        "reason",
        "status",
    )


def live_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to retrain by comparing each model's weekly metrics with the prior three weeks."""
    weekly_metrics = binary_metrics(
        with_week_start(load(spark, data_dir, SCORED)), [MODEL, "week_start"]
    )
    verdicts = history.detect_degradation(
        weekly_metrics.withColumn("metrics", columns_as_map(CORE_METRICS)),
        DegradationRules(lookback=3, decimals=9),
        order=["week_start"],
    )
    f1_change = col("primary_change").alias("f1_change")
    status = nvl2("changes", "status", "reason").alias("status")
    return verdicts.select(
        MODEL, "week_start", *CORE_METRICS, f1_change, "mean_change", status
    )


def registered_vs_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's registered metrics with its production metrics."""
    scored = load(spark, data_dir, SCORED)
    registry = load(spark, data_dir, REGISTRY)
    return history.compare_registered_to_live(scored, registry)


def _load_history_with_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.detect_degradation(
        load(spark, data_dir, HISTORY).select("record_id", MODEL, "metrics")
    )
