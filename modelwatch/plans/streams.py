"""Streaming jobs, each run from a fresh checkpoint over the table files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelwatch.columns import MODEL, PREDICTION, PROBABILITY, VERSION
from modelwatch.scaling.scratch import scratch_path
from modelwatch.sources.schemas import (
    BATCHES,
    DECISIONS,
    FORESTS,
    HISTORY,
    HOLDOUT,
    REGISTRY,
    REQUESTS,
    SCORED,
)
from modelwatch.sources.tables import table_path, table_paths
from modelwatch.streaming.approvals import run_approvals_stream
from modelwatch.streaming.degradation import run_degradation_stream
from modelwatch.streaming.monitoring import (
    run_drift_stream,
    run_metrics_stream,
    run_statistics_stream,
)
from modelwatch.streaming.retraining import run_retraining_stream
from modelwatch.streaming.scoring import run_champion_swap_stream, run_scoring_stream

_SCORES = [VERSION, PREDICTION, PROBABILITY]


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming transaction exactly once."""
    input_paths = table_paths(data_dir, BATCHES, REGISTRY, FORESTS)
    scored_df = run_scoring_stream(spark, *input_paths, scratch_path(spark, "scoring"))
    return scored_df.select("txn_id", "batch_id", MODEL, *_SCORES)


def stream_champion_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming transaction with the approved champion as of its arrival time."""
    input_paths = table_paths(data_dir, BATCHES, REGISTRY, FORESTS, REQUESTS, DECISIONS)
    scored_df = run_champion_swap_stream(
        spark, *input_paths, scratch_path(spark, "swap")
    )
    return scored_df.select("txn_id", "batch_id", MODEL, "received_at", *_SCORES)


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction and data quality statistics per model and six-hour window."""
    return run_statistics_stream(
        spark, table_path(data_dir, SCORED), scratch_path(spark, "stats")
    )


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running metrics and the quality gate result for each served version."""
    return run_metrics_stream(
        spark, table_path(data_dir, SCORED), scratch_path(spark, "metrics")
    )


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift per model and six-hour window."""
    input_paths = table_paths(data_dir, SCORED, HOLDOUT)
    return run_drift_stream(spark, *input_paths, scratch_path(spark, "drift"))


def stream_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a retraining trigger for each metric record that degrades against the model's previous three."""
    history_path = table_path(data_dir, HISTORY)
    return run_degradation_stream(
        spark, history_path, scratch_path(spark, "degradation")
    )


def stream_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build approval records from requests and decisions that may arrive out of order."""
    input_paths = table_paths(data_dir, REQUESTS, DECISIONS)
    approvals_df = run_approvals_stream(
        spark, *input_paths, scratch_path(spark, "approvals")
    )
    return approvals_df.drop("approval_comments")


def continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring, monitoring, retraining and promotion loop, and return its journal."""
    input_paths = table_paths(
        data_dir, BATCHES, SCORED, HOLDOUT, REGISTRY, FORESTS, HISTORY
    )
    return run_retraining_stream(spark, *input_paths, scratch_path(spark, "retraining"))
