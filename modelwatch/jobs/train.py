"""Train a single model on prepared splits, evaluate it on the holdout, and save its artifacts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, struct

from modelwatch.columns import ALL_METRICS, CORE_METRICS, DEFAULT_MODEL, MODEL
from modelwatch.filesystem import join_path
from modelwatch.functions.maps import (
    columns_as_map,
    entries_as_columns,
    map_of,
    struct_of,
)
from modelwatch.functions.periods import utc_now
from modelwatch.functions.scores import CONFUSION_CELLS
from modelwatch.functions.values import stable_id
from modelwatch.jobs.prepare import run_prepare
from modelwatch.operators import training
from modelwatch.operators.metrics import all_metrics
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import MAX_TREE_DEPTH, ModelSettings, SplitSettings
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.models import save_model, load_forest_nodes
from modelwatch.sources.prepared import load_split
from modelwatch.sources.schemas import HOLDOUT
from modelwatch.sources.sinks import write_json, write_parquet


@dataclass(frozen=True)
class TrainingResult:
    """The output of a training run: the model, its saved holdout, and its one-row result."""

    model: PipelineModel
    holdout: DataFrame
    result: DataFrame

    def publish(self, target: str) -> None:
        """Write the model, holdout and result to ``target``, overwriting any existing ones."""
        save_model(self.model, target)
        write_parquet(self.holdout, target, "holdout")
        write_json(self.result, target, "result")


def train_on_prepared(
    spark: SparkSession,
    prepared: str,
    output: str,
    settings: ModelSettings,
    model_name: str,
) -> TrainingResult:
    """Fit a model on the train split in ``prepared`` and evaluate it on the test split.

    Writes ``model``, ``holdout`` (the drift baseline), ``forest`` (for forests only: the nodes, as
    the model's local version) and finally ``result`` (parameters, metrics and importances).
    The result follows the training run schema, so selection can read it as a candidate,
    and the nodes are tagged with its ``run_id``.
    """
    train = load_split(spark, prepared, "train")
    test = load_split(spark, prepared, "test")
    model = training.fit(train, settings)
    model_path = save_model(model, output)
    test_with_model = test.withColumn(MODEL, lit(model_name)).select(*HOLDOUT.columns)
    holdout = write_parquet(test_with_model, output, "holdout")

    result = all_metrics(training.score(holdout, model)).select(
        lit(model_name).alias(MODEL),
        utc_now().alias("finished_at"),
        struct_of(vars(settings)).alias("parameters"),
        lit(train.count()).cast("long").alias("train_size"),
        col("row_count").alias("test_size"),
        struct(*CONFUSION_CELLS).alias("outcomes"),
        columns_as_map(ALL_METRICS).alias("metrics"),
        training.importances_column(model).alias("importances"),
    )
    # A rerun on the same data gets the same run_id, which prevents duplicate registration.
    run_id = stable_id(MODEL, "parameters", "train_size", "outcomes", "importances")
    result = materialize(result.withColumn("run_id", run_id))
    if settings.algorithm == "forest":
        run_id_lit = lit(result.first().run_id).cast("long")
        nodes = load_forest_nodes(spark, model_path, model_name).withColumn(
            "run_id", run_id_lit
        )
        write_parquet(nodes, output, "forest")
    return TrainingResult(model, holdout, write_json(result, output, "result"))


@frees_scratch
def run_fit(
    spark: SparkSession,
    prepared: str,
    output: str,
    model: ModelSettings = ModelSettings(),
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Train on prepared splits, falling back to their CSV copies if the Parquet files are unreadable.

    Writes ``model``, ``forest``, ``holdout`` and ``result``. Returns one row with the split sizes,
    the holdout metrics and the ten most important features.
    """
    result = train_on_prepared(spark, prepared, output, model, model_name).result
    top_features = array_join("importances.feature", ",").alias("top_features")
    metrics = entries_as_columns("metrics", ALL_METRICS)
    return result.select("train_size", "test_size", *metrics, top_features)


@frees_scratch
def run_train(
    spark: SparkSession,
    transactions: str,
    output: str,
    model: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Quarantine invalid rows, write a stratified split of the rest to ``prepared``, and train as in ``fit``."""
    prepared = join_path(output, "prepared")
    run_prepare(spark, transactions, prepared, split, usable_only=True)
    return run_fit(spark, prepared, output, model, model_name)


@frees_scratch
def run_quick_train(
    spark: SparkSession,
    transactions: str,
    output: str,
    target: str,
    model: ModelSettings = ModelSettings(max_depth=MAX_TREE_DEPTH),
    split: SplitSettings = SplitSettings(),
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Train fully grown trees on an unstratified random split, and publish the model to ``target``.

    Returns one row with the split sizes, and the holdout's confusion matrix counts and metrics.
    """
    prepared = join_path(output, "prepared")
    run_prepare(spark, transactions, prepared, split, stratify=False, usable_only=True)
    trained = train_on_prepared(spark, prepared, output, model, model_name)
    trained.publish(target)
    metrics = entries_as_columns("metrics", CORE_METRICS)
    return trained.result.select("train_size", "test_size", "outcomes.*", *metrics)


@frees_scratch
def run_tracked_train(
    spark: SparkSession,
    transactions: str,
    output: str,
    target: str,
    model: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
    model_name: str = DEFAULT_MODEL,
    run_name: str | None = None,
    tags: dict[str, str] | None = None,
) -> DataFrame:
    """Train on an unstratified random split as a tracked experiment run, and publish to ``target``.

    Artifacts go to ``artifacts/<run_name>``. Parameters, data statistics, metrics and tags are
    upserted into the ``runs`` table. Without ``run_name``, each call creates a new run; reusing a
    name overwrites that run. Returns the run as read back from the table.
    """
    run_name = run_name or uuid.uuid4().hex
    artifacts_path = join_path(output, "artifacts", run_name)
    prepared = join_path(artifacts_path, "prepared")
    split_stats = run_prepare(
        spark, transactions, prepared, split, stratify=False, usable_only=True
    )
    trained = train_on_prepared(spark, prepared, artifacts_path, model, model_name)

    row_count, fraud_count, feature_count = split_stats.agg(
        F.sum("row_count"), F.sum("fraud_count"), F.max("feature_count")
    ).first()
    record = trained.result.withColumns(
        {
            "run_name": lit(run_name),
            "split": struct_of(vars(split)),
            "dataset_rows": lit(row_count).cast("long"),
            "feature_count": lit(feature_count),
            "fraud_rate": lit(fraud_count / row_count),
            "tags": map_of({"experiment": model_name, **(tags or {})}),
            "artifacts": lit(artifacts_path),
        }
    )
    runs_table = KeyedTable(join_path(output, "runs"), ["run_name"], record.limit(0))
    runs_table.upsert(record)
    trained.publish(target)
    return (
        runs_table.read()
        .filter(col("run_name") == run_name)
        .select(
            "dataset_rows",
            "fraud_rate",
            "train_size",
            "test_size",
            col("parameters.trees").cast("long").alias("n_estimators"),
            col("parameters.max_depth").cast("long").alias("max_depth"),
            col("parameters.seed").cast("long").alias("random_state"),
            *entries_as_columns("metrics", CORE_METRICS),
        )
    )
