"""Resumable end-to-end pipeline for a single model, from training data to monitoring report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from modelwatch.columns import ALL_METRICS, DEFAULT_MODEL, MODEL, PREDICTION, VERSION
from modelwatch.filesystem import join_path, exists
from modelwatch.jobs.evaluate import run_evaluate
from modelwatch.jobs.inference import publish_predictions
from modelwatch.jobs.monitoring import monitor
from modelwatch.jobs.prepare import run_prepare
from modelwatch.jobs.selection import run_selection
from modelwatch.jobs.train import run_fit
from modelwatch.operators.forests import (
    StoredForests,
    serving_versions,
    with_prediction,
)
from modelwatch.scaling.scratch import frees_scratch
from modelwatch.settings import DriftRules, GatePolicy, ModelSettings, SplitSettings
from modelwatch.sources.schemas import (
    BATCHES,
    FORESTS,
    HISTORY,
    HOLDOUT,
    REGISTRY,
    SCORED,
)
from modelwatch.sources.sinks import write_parquet
from modelwatch.sources.tables import empty_table, has_data, literal_rows, read_table

log = logging.getLogger(__name__)

_RESULT_SCHEMA = {
    **dict.fromkeys(("train_size", "test_size"), "bigint"),
    **dict.fromkeys(ALL_METRICS, "double"),
    VERSION: "string",
    **dict.fromkeys(("scored_rows", "fraud_predictions", "drifted_features"), "bigint"),
}


@frees_scratch
def run_lifecycle(
    spark: SparkSession,
    transactions: str,
    output: str,
    batches: str | None = None,
    model_name: str = DEFAULT_MODEL,
    model: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
    policy: GatePolicy = GatePolicy(),
    drift_rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Run the prepare, train, evaluate, select, score and monitor steps for a new model.

    Each step writes to its own subdirectory and reads only what earlier steps saved. A completed
    step checkpoints its results in ``steps``, and a restart with the same arguments skips it. If the
    model passes the quality gates it is served as version 1, otherwise as 'local'. Without batch
    input, scoring and monitoring are skipped and their results are null. Returns one row.
    """
    model.require_forest()
    pipeline = _Lifecycle(spark, output, model_name)
    results = pipeline.once(pipeline.prepare, transactions, split)
    results |= pipeline.once(pipeline.train, model)
    results |= pipeline.once(pipeline.evaluate, policy)
    results |= pipeline.once(pipeline.select, policy)
    if batches is None or not has_data(spark, batches):
        log.warning("No batch input; skipping scoring and monitoring")
    else:
        results |= {
            **pipeline.once(pipeline.score, batches, results[VERSION]),
            "drifted_features": 0,
        }
        if results["scored_rows"]:
            results |= pipeline.once(pipeline.monitor, drift_rules)
    return literal_rows(spark, [results], _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Lifecycle:
    """The six pipeline steps. Each returns its results as a single-row DataFrame."""

    spark: SparkSession
    output: str
    model_name: str

    def once(self, step: Callable[..., DataFrame], *args: object) -> dict[str, object]:
        """Run a step unless it has already completed, and return its checkpointed results."""
        step_name = step.__name__
        if not exists(self.spark, self.path("steps", step_name, "_SUCCESS")):
            log.info("Running step %s", step_name)
            result_df = step(*args).withColumn("arguments", lit(self._describe(args)))
            write_parquet(result_df, self.path("steps"), step_name)
        results = (
            self.spark.read.parquet(self.path("steps", step_name)).first().asDict()
        )
        if results.pop("arguments") != self._describe(args):
            raise ValueError(
                f"{self.output} holds a run with other arguments; use a new folder"
            )
        return results

    def path(self, *parts: str) -> str:
        return join_path(self.output, *parts)

    def prepare(self, transactions: str, split: SplitSettings) -> DataFrame:
        split_sizes = run_prepare(
            self.spark, transactions, self.path("prepare"), split, usable_only=True
        )
        return split_sizes.agg(F.sum("row_count").alias("input_rows"))

    def train(self, model: ModelSettings) -> DataFrame:
        paths = self.path("prepare"), self.path("train")
        result_df = run_fit(self.spark, *paths, model, self.model_name)
        return result_df.select("train_size", "test_size")

    def evaluate(self, policy: GatePolicy) -> DataFrame:
        forest_path = self.path("train", "forest")
        holdout_path = self.path("train", "holdout")
        report = run_evaluate(
            self.spark, forest_path, holdout_path, self.path("evaluate"), policy
        )
        return report.select(*ALL_METRICS)

    def select(self, policy: GatePolicy) -> DataFrame:
        candidate_dir = self.path("train", "result")
        forest_dir = self.path("train", "forest")
        run_selection(
            self.spark,
            candidate_dir,
            self.path("select"),
            policy=policy,
            trained=forest_dir,
            forests=forest_dir,
        )
        registry_df = read_table(self.spark, self.path("select", "registry"), REGISTRY)
        return serving_versions(registry_df, self._forests())

    def score(self, batches: str, version: str) -> DataFrame:
        batches_df = read_table(
            self.spark,
            batches,
            BATCHES.relaxed(MODEL),
            defaults={"batch_id": 0},
            spread=True,
        )
        input_df = batches_df.withColumns(
            {MODEL: lit(self.model_name), VERSION: lit(version)}
        )
        scored_df = with_prediction(self._forests().score(input_df))
        sum_exprs = (
            F.sum(name).alias(name) for name in ("scored_rows", "fraud_predictions")
        )
        return (
            publish_predictions(scored_df, self.path("score")).agg(*sum_exprs).fillna(0)
        )

    def monitor(self, drift_rules: DriftRules) -> DataFrame:
        predictions = read_table(self.spark, self.path("score", "predictions"), SCORED)
        summary = monitor(
            predictions.filter(col(PREDICTION).isNotNull()),
            read_table(self.spark, self.path("train", "holdout"), HOLDOUT),
            empty_table(self.spark, HISTORY.columns),
            self.path("monitor"),
            drift_rules=drift_rules,
        )
        return summary.select("drifted_features")

    def _forests(self) -> StoredForests:
        return StoredForests(
            read_table(self.spark, self.path("select", "forests"), FORESTS)
        )

    def _describe(self, args: tuple) -> str:
        return repr((self.model_name, *args))
