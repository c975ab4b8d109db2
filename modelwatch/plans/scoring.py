"""Predictions and feature importances from stored forests and newly trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from modelwatch.columns import (
    DEFAULT_MODEL,
    FEATURES,
    LABEL,
    MODEL,
    PREDICTION,
    PROBABILITY,
    VERSION,
)
from modelwatch.functions.values import all_finite
from modelwatch.jobs.inference import run_shadow_scoring
from modelwatch.jobs.refitting import backtest_weekly_refits
from modelwatch.operators import training
from modelwatch.operators.forests import (
    StoredForests,
    score_with_champions,
    top_importances,
)
from modelwatch.scaling.scratch import scratch_path
from modelwatch.settings import ModelSettings
from modelwatch.sources.models import save_model, load_forest_nodes
from modelwatch.sources.schemas import (
    BATCHES,
    FORESTS,
    HOLDOUT,
    REGISTRY,
    SCORED,
    TRAIN,
)
from modelwatch.sources.tables import load, table_paths

# Boosting trains trees sequentially, so use fewer and shallower trees than for a random forest.
BOOSTED_TREES = ModelSettings("boosted", trees=20, max_depth=4)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's prediction and fraud probability for every new transaction."""
    scored_df = score_with_champions(
        load(spark, data_dir, BATCHES, spread=True),
        load(spark, data_dir, REGISTRY),
        StoredForests(load(spark, data_dir, FORESTS)),
    )
    return scored_df.select(
        "txn_id", "batch_id", MODEL, VERSION, PREDICTION, PROBABILITY
    )


def shadow_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new transactions with both champion and challenger, serving the champion's prediction."""
    input_paths = table_paths(data_dir, BATCHES, REGISTRY, FORESTS)
    return run_shadow_scoring(spark, *input_paths, scratch_path(spark, "shadow")).drop(
        "batch_id", LABEL
    )


def importance_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of every stored forest."""
    importances_df = top_importances(load(spark, data_dir, FORESTS)).select(
        MODEL, VERSION, posexplode("importances").alias("position", "entry")
    )
    rank = (col("position") + 1).cast("long").alias("place")
    return importances_df.select(MODEL, VERSION, rank, "entry.*")


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the full training data and return its nodes as rows for the forests table."""
    model_path = save_model(
        training.fit(load(spark, data_dir, TRAIN)), scratch_path(spark, "forest")
    )
    return load_forest_nodes(spark, model_path, DEFAULT_MODEL).drop("features")


def forest_fit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one forest on the full training data and score all new transactions with it."""
    model = training.fit(load(spark, data_dir, TRAIN))
    scored_df = training.score(load(spark, data_dir, BATCHES, spread=True), model)
    return scored_df.select("txn_id", "batch_id", LABEL, PREDICTION, PROBABILITY)


def boosted_fit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees, save the model for the scoring jobs, and score the test sets."""
    model = training.fit(load(spark, data_dir, TRAIN), BOOSTED_TREES)
    save_model(model, scratch_path(spark, "boosted"))
    test_df = load(spark, data_dir, HOLDOUT).filter(all_finite(FEATURES))
    return training.score(test_df, model).select(
        "txn_id", MODEL, LABEL, PREDICTION, PROBABILITY
    )


def weekly_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining on an expanding window against the served predictions."""
    return backtest_weekly_refits(load(spark, data_dir, SCORED))
