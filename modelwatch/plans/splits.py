"""Train/test splitting and baseline selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelwatch.columns import LABEL, MODEL
from modelwatch.functions.values import is_binary
from modelwatch.operators.splits import select_baseline, split_rows
from modelwatch.sources.schemas import HOLDOUT, SCORED, TRAIN
from modelwatch.sources.tables import load


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the training data in a reproducible, unstratified split."""
    return split_rows(load(spark, data_dir, TRAIN).select("txn_id", "time_s", LABEL))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each model's labelled production rows 80/20 with exact per-class quotas."""
    labelled_df = (
        load(spark, data_dir, SCORED)
        .filter(is_binary(LABEL))
        .select(MODEL, "txn_id", LABEL)
    )
    return split_rows(labelled_df, by=[MODEL], stratify=LABEL)


def baseline_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's test set as its drift baseline, falling back to its earliest scored rows."""
    holdout_df = load(spark, data_dir, HOLDOUT).select(MODEL, "txn_id")
    baseline_df = select_baseline(load(spark, data_dir, SCORED), holdout_df)
    return baseline_df.select(MODEL, "baseline_source", "txn_id")
