"""The batch jobs, run with their default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelwatch.columns import MODEL
from modelwatch.jobs.approvals import run_approval_decisions, run_version_comparison
from modelwatch.jobs.evaluate import run_evaluate
from modelwatch.jobs.inference import run_inference, run_role_champion_inference
from modelwatch.jobs.lifecycle import run_lifecycle
from modelwatch.jobs.mixed_batches import run_mixed_inference
from modelwatch.jobs.monitoring import run_drift_report, run_monitoring
from modelwatch.jobs.own_columns import run_own_columns_training, run_source_preparation
from modelwatch.jobs.own_drift import run_own_columns_drift
from modelwatch.jobs.own_evaluation import run_own_features_evaluation
from modelwatch.jobs.prepare import run_prepare
from modelwatch.jobs.prepared_refits import run_prepared_refit, run_upload_split
from modelwatch.jobs.registration import run_registration
from modelwatch.jobs.retraining import (
    run_refit_promotion,
    run_retraining,
    run_upload_retraining,
)
from modelwatch.jobs.selection import run_majority_selection, run_selection
from modelwatch.jobs.train import run_quick_train, run_tracked_train, run_train
from modelwatch.scaling.scratch import scratch_path
from modelwatch.settings import GatePolicy
from modelwatch.sources.schemas import (
    BATCHES,
    DECISIONS,
    FORESTS,
    HISTORY,
    HOLDOUT,
    REGISTRY,
    REQUESTS,
    RUNS,
    SCORED,
    TRAIN,
    UPLOAD_LINES,
)
from modelwatch.sources.tables import table_path, table_paths


def prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training data and save a stratified 80/20 train/test split."""
    return run_prepare(
        spark, table_path(data_dir, TRAIN), scratch_path(spark, "prepare")
    )


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest, evaluate it on the holdout, and save the model, metrics and importances."""
    return run_train(spark, table_path(data_dir, TRAIN), scratch_path(spark, "train"))


def quick_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fully grown trees with an unstratified random holdout, and publish the outputs."""
    output_dir = scratch_path(spark, "train")
    publish_dir = scratch_path(spark, "published")
    return run_quick_train(spark, table_path(data_dir, TRAIN), output_dir, publish_dir)


def tracked_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from raw data, logging the parameters, statistics, metrics and model as one experiment."""
    output_dir = scratch_path(spark, "experiments")
    publish_dir = scratch_path(spark, "published")
    return run_tracked_train(
        spark, table_path(data_dir, TRAIN), output_dir, publish_dir
    )


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored forest on its test set, and apply the promotion gates."""
    input_paths = table_paths(data_dir, FORESTS, HOLDOUT)
    return run_evaluate(spark, *input_paths, scratch_path(spark, "evaluate"))


def register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the candidates that meet the metric thresholds as challengers."""
    runs_path, registry_path = table_paths(data_dir, RUNS, REGISTRY)
    return run_registration(
        spark, runs_path, scratch_path(spark, "register"), registry_path
    )


def selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register candidates that pass the gates, and request approval for those that beat the champion."""
    runs_path, registry_path = table_paths(data_dir, RUNS, REGISTRY)
    return run_selection(
        spark, runs_path, scratch_path(spark, "selection"), registry_path
    ).select(
        "run_id", MODEL, "status", "version_no", "champion_version", "wins", "losses"
    )


def auto_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote winning candidates without approval, comparing later candidates with the new champion."""
    runs_path, registry_path = table_paths(data_dir, RUNS, REGISTRY)
    policy = GatePolicy(require_approval=False)
    decisions_df = run_selection(
        spark, runs_path, scratch_path(spark, "selection"), registry_path, policy
    )
    return decisions_df.select(
        "run_id", MODEL, "action", "version_no", "champion_version"
    )


def majority_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register candidates, promote those that win at least 3 of 4 metrics, and export new champions."""
    runs_path, registry_path = table_paths(data_dir, RUNS, REGISTRY)
    output_dir = scratch_path(spark, "selection")
    export_dir = scratch_path(spark, "export")
    return run_majority_selection(
        spark, runs_path, output_dir, export_dir, registry_path
    )


def approval_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate approvers' decisions, update the records, and promote or archive the versions."""
    decisions_path, requests_path, registry_path = table_paths(
        data_dir, DECISIONS, REQUESTS, REGISTRY
    )
    output_dir = scratch_path(spark, "approvals")
    return run_approval_decisions(
        spark, decisions_path, requests_path, output_dir, registry_path
    )


def inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every new batch with its champion or local fallback model, and summarize the results."""
    input_paths = table_paths(data_dir, BATCHES, REGISTRY, FORESTS)
    return run_inference(spark, *input_paths, scratch_path(spark, "inference"))


def role_champion_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the latest version in the champion role (no fallback), and report per-class metrics."""
    input_paths = table_paths(data_dir, BATCHES, REGISTRY, FORESTS)
    return run_role_champion_inference(
        spark, *input_paths, scratch_path(spark, "inference")
    )


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's statistics, drifted feature count and retraining status."""
    scored_path, baseline_path, history_path = table_paths(
        data_dir, SCORED, HOLDOUT, HISTORY
    )
    return run_monitoring(
        spark,
        scored_path,
        scratch_path(spark, "monitoring"),
        baseline_path,
        history_path,
    )


def drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the appropriate drift test for each feature, and flag dataset drift per model."""
    input_paths = table_paths(data_dir, SCORED, HOLDOUT)
    return run_drift_report(spark, *input_paths, scratch_path(spark, "drift"))


def retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the models whose live metrics have degraded, using their recent labelled rows."""
    input_paths = table_paths(data_dir, SCORED, HISTORY)
    return run_retraining(spark, *input_paths, scratch_path(spark, "retrain"))


def refit_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain every served model, and promote it if it passes the gates and beats the champion."""
    scored_path, registry_path = table_paths(data_dir, SCORED, REGISTRY)
    return run_refit_promotion(
        spark, scored_path, scratch_path(spark, "refit"), registry_path
    )


def upload_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only the degraded models on their uploads, and promote them subject to the gates."""
    *input_paths, registry_path = table_paths(
        data_dir, UPLOAD_LINES, SCORED, HISTORY, REGISTRY
    )
    output_dir = scratch_path(spark, "retrain")
    return run_upload_retraining(
        spark,
        *input_paths,
        output_dir,
        auto_promote=True,
        registry=registry_path,
        lines_table=True,
    )


def own_columns_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data, train a forest and apply the gates for each distinct upload schema."""
    lines_path = table_path(data_dir, UPLOAD_LINES)
    return run_own_columns_training(
        spark, lines_path, scratch_path(spark, "layouts"), lines_table=True
    )


def own_features_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and gate every stored forest on labelled uploads, requiring only the features it uses."""
    input_paths = table_paths(data_dir, FORESTS, UPLOAD_LINES)
    return run_own_features_evaluation(
        spark, *input_paths, scratch_path(spark, "evaluate"), lines_table=True
    )


def own_columns_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each model's older and newer uploads on their shared numeric columns."""
    lines_path = table_path(data_dir, UPLOAD_LINES)
    return run_own_columns_drift(
        spark, lines_path, scratch_path(spark, "drift"), lines_table=True
    )


def mixed_batch_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploads with different schemas, and profile every column of the written predictions."""
    lines_path, forests_path, registry_path = table_paths(
        data_dir, UPLOAD_LINES, FORESTS, REGISTRY
    )
    output_dir = scratch_path(spark, "inference")
    return run_mixed_inference(
        spark, lines_path, forests_path, output_dir, registry_path, lines_table=True
    )


def adaptive_refit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every uploaded dataset, then train and evaluate one forest per dataset on the saved splits."""
    splits_dir = scratch_path(spark, "split")
    run_upload_split(
        spark, table_path(data_dir, UPLOAD_LINES), splits_dir, lines_table=True
    )
    return run_prepared_refit(spark, splits_dir, scratch_path(spark, "refit"))


def fallback_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every named dataset from its first usable source, and create a stratified 80/20 split."""
    source_paths = table_paths(data_dir, UPLOAD_LINES)
    return run_source_preparation(
        spark, source_paths, scratch_path(spark, "prepare"), lines_table=True
    )


def approval_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare challenger and champion metrics for each approval request, and recommend a decision."""
    input_paths = table_paths(data_dir, REQUESTS, REGISTRY)
    return run_version_comparison(
        spark, *input_paths, scratch_path(spark, "comparisons")
    )


def lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six lifecycle steps, from data preparation to monitoring, for one new model."""
    train_path, batches_path = table_paths(data_dir, TRAIN, BATCHES)
    return run_lifecycle(
        spark, train_path, scratch_path(spark, "lifecycle"), batches_path
    )
