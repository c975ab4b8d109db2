"""Profiling and validation of uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelwatch.jobs.prepared_refits import run_upload_split
from modelwatch.jobs.uploads import run_source_resolution, run_upload_validation
from modelwatch.operators import uploads
from modelwatch.operators.drift import distance_drift_columns
from modelwatch.scaling.scratch import scratch_path
from modelwatch.sources.schemas import HOLDOUT, UPLOAD_LINES
from modelwatch.sources.tables import load, table_path


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's schema from all of its values."""
    return uploads.infer_column_types(_uploads(spark, data_dir))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for required columns, malformed lines and missing values."""
    lines_path = table_path(data_dir, UPLOAD_LINES)
    return run_upload_validation(
        spark, lines_path, scratch_path(spark, "validation"), lines_table=True
    )


def fallback_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dataset name to its first valid source, preferring the datastore to the local copy."""
    lines_path = table_path(data_dir, UPLOAD_LINES)
    return run_source_resolution(
        spark, [lines_path], scratch_path(spark, "sources"), lines_table=True
    )


def feature_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each uploaded record into features and a target (the label if present, else the last column)."""
    return uploads.features_and_target(_uploads(spark, data_dir))


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each upload's model inputs, excluding ID, time and label, and count its valid labels."""
    return uploads.inference_features(_uploads(spark, data_dir))


def adaptive_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each upload for retraining, stratifying when the target has low cardinality."""
    lines_path = table_path(data_dir, UPLOAD_LINES)
    return run_upload_split(
        spark, lines_path, scratch_path(spark, "split"), lines_table=True
    )


def common_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each upload and its model's baseline on their common features."""
    baseline_df = load(spark, data_dir, HOLDOUT, spread=True)
    return uploads.compare_with_baseline(_uploads(spark, data_dir), baseline_df).select(
        "file_id",
        "feature",
        "common_no",
        "n_base",
        "n_cur",
        *distance_drift_columns("wasserstein"),
    )


def _uploads(spark: SparkSession, data_dir: str) -> uploads.Uploads:
    return uploads.Uploads(load(spark, data_dir, UPLOAD_LINES, spread=True))
