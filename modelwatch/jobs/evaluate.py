"""Evaluate stored models on their test sets and apply the promotion gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_entries, when

from modelwatch.columns import ALL_METRICS, FEATURES, LABEL, MODEL, VERSION
from modelwatch.functions.maps import columns_as_map, entries_as_columns, struct_of
from modelwatch.functions.values import quoted
from modelwatch.operators import gates, quality
from modelwatch.operators.forests import (
    StoredForests,
    find_corrupt_forests,
    score_with_every_forest,
    top_importances,
)
from modelwatch.operators.metrics import all_metrics, classification_report_entries
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import GatePolicy
from modelwatch.sources.schemas import FORESTS, HOLDOUT
from modelwatch.sources.sinks import write_json, write_parquet
from modelwatch.sources.tables import read_table

_FOREST_KEY = [MODEL, VERSION]


@frees_scratch
def run_evaluate(
    spark: SparkSession,
    forests: str,
    holdout: str,
    output: str,
    policy: GatePolicy = GatePolicy(),
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """Evaluate each stored forest on its model's test set and apply the promotion gates.

    Writes ``reports`` (one nested document per forest), ``quarantine`` (invalid test rows) and
    ``not_evaluated`` (forests that scored no rows and models with no stored forest). In both JSON
    outputs, ``damage`` describes any corruption that excludes some of a forest's trees from scoring.
    Gate failures are reported rather than raised. Returns one row per evaluated forest.
    """
    stored_forests = StoredForests(read_table(spark, forests, FORESTS), features)
    holdout_schema = HOLDOUT.with_features(features)
    test_df = read_table(spark, holdout, holdout_schema, spread=True).select(
        *map(quoted, holdout_schema.columns)
    )
    row_error = quality.training_row_error(features)
    write_parquet(
        test_df.withColumn("reason", row_error).filter(row_error.isNotNull()),
        output,
        "quarantine",
    )

    scored_df = score_with_every_forest(
        quality.usable_rows(test_df, features), stored_forests, [*_FOREST_KEY, LABEL]
    )
    importances_df = top_importances(
        stored_forests.nodes, top_feature_count(policy), features
    )
    corrupt_df = materialize(find_corrupt_forests(stored_forests.nodes, features))
    evaluated_df = (
        all_metrics(scored_df, _FOREST_KEY)
        .join(importances_df, _FOREST_KEY)
        .join(corrupt_df, _FOREST_KEY, "left")
    )
    reports_df = write_json(
        build_evaluation_reports(evaluated_df, policy), output, "reports"
    )

    unevaluated_df = stored_forests.catalog.join(
        reports_df, _FOREST_KEY, "left_anti"
    ).join(corrupt_df, _FOREST_KEY, "left")
    reason = when(col("damage").isNull(), "no_usable_test_rows").otherwise(
        "damaged_forest"
    )
    missing_forests_df = (
        test_df.select(MODEL)
        .distinct()
        .join(stored_forests.catalog, MODEL, "left_anti")
    )
    skipped_df = unevaluated_df.withColumn("reason", reason).unionByName(
        missing_forests_df.withColumn("reason", lit("no_stored_forest")),
        allowMissingColumns=True,
    )
    write_json(skipped_df, output, "not_evaluated")

    metrics = entries_as_columns("metrics", ALL_METRICS)
    return reports_df.select(
        *_FOREST_KEY, "test_rows", *metrics, "status", "promotion_eligible"
    )


def top_feature_count(policy: GatePolicy) -> int:
    """Return the number of feature importances to report: ten, or more if the policy requires it."""
    return max(policy.min_tracked_features, GatePolicy.min_tracked_features)


def build_evaluation_reports(evaluated_df: DataFrame, policy: GatePolicy) -> DataFrame:
    """Build a nested report per forest from ``all_metrics``, feature importances and corruption details."""
    metrics = columns_as_map(ALL_METRICS)
    importances = col("importances")
    gate_results = gates.gate_verdicts(metrics, importances, policy)
    return evaluated_df.select(
        *_FOREST_KEY,
        gate_results.pop("status").alias("status"),
        gate_results.pop("promotion_eligible").alias("promotion_eligible"),
        col("row_count").alias("test_rows"),
        metrics.alias("metrics"),
        gates.metric_checks(metrics, policy).alias("metric_checks"),
        array(array("tn", "fp"), array("fn", "tp")).alias("confusion_matrix"),
        classification_report_entries().alias("classification_report"),
        map_from_entries(importances).alias("feature_importance"),
        struct_of(gates.explainability(importances, policy)).alias("explainability"),
        struct_of(gate_results).alias("gates"),
        "damaged_trees",
        "damage",
    )
