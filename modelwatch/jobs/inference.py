"""Batch inference on new transactions.

Outputs are partitioned by batch. Rescoring a batch overwrites its predictions, quarantine and
summary without affecting other batches. If the input has no ``model_name`` or ``batch_id``
column, the corresponding argument supplies the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    try_divide,
    when,
)

from modelwatch.columns import (
    BROKEN_LINE,
    DEFAULT_MODEL,
    FEATURES,
    LABEL,
    LOCAL_VERSION,
    MODEL,
    PREDICTION,
    PROBABILITY,
    VERSION,
    header_to_column_name,
)
from modelwatch.functions.maps import struct_of
from modelwatch.functions.scores import (
    CONFUSION_CELLS,
    class_metrics,
    class_support,
    confusion_counts,
    confusion_total,
)
from modelwatch.operators import quality, training
from modelwatch.operators.forests import (
    StoredForests,
    score_with_serving_versions,
    score_with_champions,
    score_with_shadow,
    stored_versions,
)
from modelwatch.operators.metrics import classification_report_entries
from modelwatch.operators.registry import CHAMPION_ROLE, champion_overview
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.sources.models import load_model
from modelwatch.sources.schemas import BATCHES, FORESTS, REGISTRY
from modelwatch.sources.sinks import (
    publish_csv,
    publish_json,
    publish_quarantine,
    write_json,
    write_parquet,
)
from modelwatch.sources.tables import read_table


@frees_scratch
def run_inference(
    spark: SparkSession,
    batches: str,
    registry: str,
    forests: str,
    output: str,
    model_name: str | None = None,
    batch_id: int = 0,
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """Score each batch with its model's champion, falling back to the model's local forest.

    Writes ``predictions`` (CSV), ``quarantine`` and ``summaries`` (JSON, with a classification
    report when labels are available). Returns one row per batch and model.
    """
    batches_df = _read_batches(spark, batches, model_name, batch_id, features)
    stored_forests = StoredForests(read_table(spark, forests, FORESTS), features)
    scored_df = score_with_champions(
        batches_df, read_table(spark, registry, REGISTRY), stored_forests
    )
    return _drop_summary_details(publish_predictions(scored_df, output, features))


@frees_scratch
def run_saved_model_inference(
    spark: SparkSession,
    batches: str,
    models: list[str],
    output: str,
    model_name: str = DEFAULT_MODEL,
    batch_id: int = 0,
) -> DataFrame:
    """Score all batches with the first loadable model in ``models``, bypassing the registry.

    Supports any saved classifier, using the features it was trained on. Outputs match ``inference``.
    """
    model, _ = load_model(spark, *models)
    features = [header_to_column_name(name) for name in training.model_features(model)]
    batches_df = _read_batches(spark, batches, model_name, batch_id, features)
    batches_df = batches_df.withColumn(VERSION, lit(LOCAL_VERSION))
    scored_df = training.score(batches_df, training.with_feature_names(model, features))
    return _drop_summary_details(publish_predictions(scored_df, output, features))


@frees_scratch
def run_role_champion_inference(
    spark: SparkSession,
    batches: str,
    registry: str,
    forests: str,
    output: str,
    model_name: str | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """Score with the latest version in the champion role, regardless of status and with no fallback.

    In addition to the ``inference`` outputs, writes ``champions``, an export of the forests used;
    ``errors``, the models without a loadable champion; and ``model_summaries``. Returns per-class
    counts and metrics for each scored model.
    """
    batches_df = _read_batches(spark, batches, model_name, batch_id)
    registry_df = read_table(spark, registry, REGISTRY)
    nodes = read_table(spark, forests, FORESTS)
    champions = LookupTable(
        stored_versions(registry_df, StoredForests(nodes), CHAMPION_ROLE)
    )
    champion_nodes = write_parquet(
        champions.attach(nodes, [MODEL, VERSION]), output, "champions"
    )
    scored_df = score_with_serving_versions(
        batches_df, champions, StoredForests(champion_nodes)
    )

    count_cols = ["batch_size", "scored_rows", "fraud_predictions", *CONFUSION_CELLS]
    model_totals = (
        publish_predictions(scored_df, output)
        .groupBy(MODEL, col(VERSION).cast("long").alias("version_no"))
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    unscored_models = model_totals.filter(col("version_no").isNull()).select(
        MODEL, "batch_size"
    )
    error_code = when(col("role_only_version").isNull(), "no_champion").otherwise(
        "forest_not_stored"
    )
    errors = unscored_models.join(champion_overview(registry_df), MODEL, "left")
    write_json(
        errors.select(MODEL, "batch_size", error_code.alias("error")), output, "errors"
    )

    scored_models = model_totals.filter(col("scored_rows") > 0)
    model_summaries = scored_models.withColumn(
        "classification_report", classification_report_entries()
    )
    class_reports = inline(array(_build_class_report(0), _build_class_report(1)))
    return write_json(model_summaries, output, "model_summaries").select(
        MODEL, class_reports
    )


@frees_scratch
def run_shadow_scoring(
    spark: SparkSession,
    batches: str,
    registry: str,
    forests: str,
    output: str,
    model_name: str | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """Score with each model's champion and its latest challenger, which never affects served predictions.

    Writes and returns ``shadow_log``: the champion and challenger versions, probabilities and
    predictions for every scorable row of the models that have both forests.
    """
    batches_df = _read_batches(spark, batches, model_name, batch_id)
    input_df = batches_df.select("txn_id", "batch_id", MODEL, LABEL, *FEATURES)
    stored_forests = StoredForests(read_table(spark, forests, FORESTS))
    scored_df = score_with_shadow(
        input_df, read_table(spark, registry, REGISTRY), stored_forests
    )
    return write_parquet(scored_df.drop(*FEATURES), output, "shadow_log")


def publish_predictions(
    scored_df: DataFrame, output: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Write predictions, quarantined rows and summaries per batch, and return the summaries.

    A row that could not be scored appears in the predictions with empty scores, and in the
    quarantine with the reason. Scores are materialized so the model runs once for all outputs.
    """
    scored_df = materialize(scored_df)
    summaries = materialize(
        scored_df.groupBy("batch_id", MODEL, VERSION)
        .agg(
            count("*").alias("batch_size"),
            *quality.fraud_flag_aggregates(),
            *confusion_counts(),
        )
        .withColumn("has_ground_truth", confusion_total() > 0)
        .withColumn("accuracy", try_divide(col("tp") + col("tn"), confusion_total()))
        .withColumn("classification_report", classification_report_entries())
    )
    no_model_error = when(col(VERSION).isNull(), "no_model")
    scoring_error = coalesce(
        no_model_error, quality.feature_error(features), lit("damaged_forest")
    )
    reason = quality.broken_line_or_error(scored_df, scoring_error)
    unscored_df = scored_df.filter(col(PREDICTION).isNull()).drop(
        PREDICTION, PROBABILITY
    )
    publish_csv(scored_df.drop(BROKEN_LINE), output, "predictions", "batch_id")
    publish_quarantine(
        unscored_df.withColumn("reason", reason), summaries.select("batch_id"), output
    )
    publish_json(summaries, output, "summaries", "batch_id")
    return summaries


def _read_batches(
    spark: SparkSession,
    path: str,
    model_name: str | None,
    batch_id: int,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    defaults = {MODEL: model_name, "batch_id": batch_id}
    schema = BATCHES.with_features(features)
    return read_table(
        spark, path, schema, defaults=defaults, spread=True, keep_broken=True
    )


def _drop_summary_details(summaries: DataFrame) -> DataFrame:
    return summaries.drop(*CONFUSION_CELLS, "classification_report")


def _build_class_report(label: int) -> Column:
    fraud_count = col("fraud_predictions")
    has_labels = confusion_total() > 0
    return struct_of(
        {
            "class_no": label,
            "version_no": col("version_no"),
            "predicted_rows": (
                fraud_count if label == 1 else col("scored_rows") - fraud_count
            ),
            "support": class_support(label),
            **{
                name: when(has_labels, value)
                for name, value in class_metrics(label).items()
            },
        }
    )
