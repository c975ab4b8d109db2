"""Monitor served models: summary statistics, feature drift and performance degradation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from modelwatch.columns import ALL_METRICS, DRAW, FEATURES, LABEL, MODEL, VERSION
from modelwatch.filesystem import exists
from modelwatch.functions.maps import struct_of
from modelwatch.functions.values import as_number, nan_to_null, quoted
from modelwatch.operators import drift, quality
from modelwatch.operators import history as records
from modelwatch.operators.distributions import compare_features
from modelwatch.operators.profiles import shared_histograms
from modelwatch.operators.splits import select_baseline
from modelwatch.scaling.ordered import numbered
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import MONITORING_DEGRADATION, DegradationRules, DriftRules
from modelwatch.sources.schemas import BATCHES, HISTORY, HOLDOUT, SCORED, TRAIN
from modelwatch.sources.sinks import read_json_output, write_json
from modelwatch.sources.tables import (
    conform_to_schema,
    read_or_empty,
    read_table,
    open_keyed_table,
)

_TEST_RESULT_COLUMNS = [
    "n_base",
    "n_cur",
    "test_name",
    "statistic",
    "p_value",
    "drifted",
]
# Excluded when inferring custom features: columns in the declared schemas and output partition columns.
_METADATA_COLUMNS = {*SCORED.columns, *BATCHES.columns, *TRAIN.columns, DRAW} | {
    "split",
    "batch",
    "file",
    "layout",
    "data_set",
    "delivery",
}
# Fallback for a preparation report that does not specify a test size.
_DEFAULT_TEST_SIZE = 30_000


@frees_scratch
def run_monitoring(
    spark: SparkSession,
    scored: str,
    output: str,
    baseline: str | None = None,
    history: str | None = None,
    drift_rules: DriftRules = DriftRules(),
    degradation: DegradationRules = MONITORING_DEGRADATION,
    fallback_baseline: bool = False,
    preparation: str | None = None,
    ignored: tuple[str, ...] = (),
) -> DataFrame:
    """Report each model's statistics and feature drift, and whether it needs retraining.

    Every numeric column present in both inputs is treated as a feature, except for IDs,
    timestamps, labels, scores and the ``ignored`` columns.

    Drift detection is skipped for a model without a baseline, unless ``fallback_baseline`` is set.
    The fallback is its first scored rows: as many as the ``preparation`` report's test size, or else
    the first half. Retraining is 'unchecked' for a model without labelled rows. Writes ``drift``,
    one document per model and feature, and ``summaries``. Returns one row per model.
    """
    current_df, baseline_df, features = _read_drift_inputs(
        spark, scored, baseline, ignored
    )
    if fallback_baseline:
        baseline_df = select_baseline(
            current_df,
            baseline_df,
            fallback_rows=read_reported_test_size(spark, preparation),
        )
    history_df = read_or_empty(spark, history, HISTORY)
    return monitor(
        current_df, baseline_df, history_df, output, features, drift_rules, degradation
    ).select(
        MODEL,
        "batch_rows",
        "fraud_predictions",
        "baseline_rows",
        "drifted_features",
        "retraining",
    )


def read_reported_test_size(spark: SparkSession, preparation: str | None) -> int | None:
    """Return the test set size from a preparation job's ``result``, or None if there is no report."""
    if preparation is None or not exists(spark, preparation):
        return None
    reports = read_json_output(
        spark,
        preparation,
        "test_size long, splits array<struct<split: string, row_count: long>>",
    )
    test_size = coalesce("test_size", map_from_entries("splits")["test"])
    return reports.agg(F.max(test_size)).first()[0] or _DEFAULT_TEST_SIZE


def monitor(
    scored: DataFrame,
    baseline: DataFrame,
    history: DataFrame,
    output: str,
    features: Sequence[str] = FEATURES,
    drift_rules: DriftRules = DriftRules(),
    degradation: DegradationRules = MONITORING_DEGRADATION,
    models: DataFrame | None = None,
) -> DataFrame:
    """Apply the ``run_monitoring`` checks to DataFrames for the given features and return the full summaries.

    Every model in ``models`` gets a summary, even without scored rows, and keeps any extra columns.
    """
    source_col = (
        col("baseline_source")
        if "baseline_source" in baseline.columns
        else lit("holdout")
    )
    baseline_sources = baseline.select(
        MODEL, source_col.alias("baseline_source")
    ).distinct()
    summary = quality.monitoring_summary(scored, baseline, [MODEL], (), features)
    if models is not None:
        summary = models.join(summary, MODEL, "left").fillna(
            0, ["batch_rows", "fraud_predictions"]
        )
    statistics = materialize(summary.join(baseline_sources, MODEL, "left"))
    report = _write_drift_report(
        scored, baseline, statistics, features, drift_rules, output
    )
    dataset_drift = drift.dataset_drift(
        report.filter(col("skipped").isNull()), [MODEL], drift_rules
    )
    degradation_df = records.detect_live_degradation(
        scored, history, degradation
    ).select(
        MODEL,
        "metrics",
        col("status").alias("retraining"),
        struct("reason", "primary_change", "mean_change", "changes").alias(
            "degradation"
        ),
    )
    summaries = (
        statistics.join(dataset_drift, MODEL, "left")
        .join(degradation_df, MODEL, "left")
        .fillna(
            {"features_compared": 0, "drifted_features": 0, "retraining": "unchecked"}
        )
    )
    return write_json(summaries, output, "summaries")


@frees_scratch
def run_drift_report(
    spark: SparkSession,
    scored: str,
    baseline: str,
    output: str,
    drift_rules: DriftRules = DriftRules(),
    histograms: bool = False,
    ignored: tuple[str, ...] = (),
) -> DataFrame:
    """Select a drift test for each feature, and report feature and dataset drift for every model.

    Features are selected as in ``monitoring``.

    Both inputs must exist, and the scored input must have predictions. Writes ``drift``;
    ``summaries``, with the shape of each input and whether labels are available; and optionally
    ``histograms`` for charts. Returns one row per model and compared feature.
    """
    current_df, baseline_df, features = _read_drift_inputs(
        spark, scored, baseline, ignored
    )
    baseline_sizes = baseline_df.groupBy(MODEL).agg(count("*").alias("baseline_rows"))
    model_stats = materialize(
        quality.batch_summary(current_df, [MODEL])
        .join(baseline_sizes, MODEL, "left")
        .withColumn("baseline_source", when(col("baseline_rows") > 0, "holdout"))
        .fillna({"baseline_rows": 0})
    )
    report = _write_drift_report(
        current_df, baseline_df, model_stats, features, drift_rules, output
    )
    feature_drift = report.filter(col("skipped").isNull())
    if histograms and features:
        write_json(
            shared_histograms(baseline_df, current_df, [MODEL], features),
            output,
            "histograms",
        )

    summaries = model_stats.join(
        drift.dataset_drift(feature_drift, [MODEL], drift_rules), MODEL, "left"
    )
    output_df = summaries.select(
        MODEL,
        struct_of({"rows": col("baseline_rows"), "features": len(features)}).alias(
            "baseline"
        ),
        struct_of({"rows": col("batch_size"), "features": len(features)}).alias(
            "current"
        ),
        "has_ground_truth",
        "features_compared",
        "drifted_features",
        "dataset_drift",
    )
    dataset_drift = write_json(output_df, output, "summaries").select(
        MODEL, "dataset_drift"
    )
    return feature_drift.join(dataset_drift, MODEL).drop(
        "p_value", "skipped", "baseline_source"
    )


@frees_scratch
def run_metric_recording(
    spark: SparkSession, scored: str, output: str, history: str | None = None
) -> DataFrame:
    """Compute daily metrics for each served version and upsert them into the history.

    The ``history`` table is seeded from the given history, or starts empty. Recomputing a day replaces
    its record. Returns the full history, numbered per model, with this job's records flagged ``is_new``.
    """
    history_table = open_keyed_table(
        output, "history", HISTORY, read_or_empty(spark, history, HISTORY)
    )
    scored_df = read_table(spark, scored, SCORED.requiring("scored_at", VERSION))
    history_table.upsert(
        records.with_record_ids(records.daily_records(scored_df), history_table.read())
    )

    metric_cols = [
        nan_to_null(col("metrics")[name]).alias(name) for name in ALL_METRICS
    ]
    is_new = col("record_key").isNotNull().alias("is_new")
    detail_cols = ["recorded_at", VERSION, "environment"]
    flattened_df = history_table.read().select(
        MODEL, "record_id", *detail_cols, *metric_cols, is_new
    )
    numbered_df = numbered(flattened_df, [MODEL], ["record_id"], "seq")
    return numbered_df.select(MODEL, "seq", *detail_cols, *ALL_METRICS, "is_new")


def _read_drift_inputs(
    spark: SparkSession, scored: str, baseline: str | None, ignored: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the scored and baseline DataFrames and their shared features, excluding labels and scores."""
    current_df = read_table(
        spark, scored, SCORED.relaxed(*FEATURES), fill=False, spread=True
    )
    baseline_df = read_or_empty(
        spark, baseline, HOLDOUT.relaxed(*FEATURES, LABEL), fill=False, spread=True
    )
    default_features = [
        name
        for name in FEATURES
        if name in current_df.columns and name in baseline_df.columns
    ]
    custom_features = _infer_custom_features(
        current_df, baseline_df if baseline else current_df
    )
    ignored_cols = {name.lower() for name in ignored}
    features = [
        name
        for name in (*default_features, *custom_features)
        if name.lower() not in ignored_cols
    ]
    scored_schema, baseline_schema = (
        schema.with_features([*FEATURES, *custom_features])
        for schema in (SCORED, HOLDOUT)
    )
    return (
        conform_to_schema(current_df, scored_schema),
        conform_to_schema(baseline_df, baseline_schema),
        features,
    )


def _infer_custom_features(current_df: DataFrame, baseline: DataFrame) -> list[str]:
    """Return undeclared feature columns in both inputs. Baseline string columns need at least one numeric value."""

    def get_candidate_columns(df: DataFrame) -> dict[str, str]:
        eligible_cols = (
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType | StringType)
        )
        return {
            name.lower(): name
            for name in eligible_cols
            if name.lower() not in _METADATA_COLUMNS
        }

    current_cols = get_candidate_columns(current_df)
    baseline_types = dict(baseline.dtypes)
    shared_cols = [
        name
        for key, name in get_candidate_columns(baseline).items()
        if key in current_cols
    ]
    string_cols = [name for name in shared_cols if baseline_types[name] == "string"]
    count_exprs = [count(as_number(col(quoted(name)))) for name in string_cols]
    numeric_counts = (
        dict(zip(string_cols, baseline.agg(*count_exprs).first()))
        if string_cols
        else {}
    )
    return [name for name in shared_cols if numeric_counts.get(name) != 0]


def _write_drift_report(
    scored: DataFrame,
    baseline: DataFrame,
    model_stats: DataFrame,
    features: Sequence[str],
    rules: DriftRules,
    output: str,
) -> DataFrame:
    """Write one document per model and feature, with the drift test result or the reason it was ``skipped``."""
    comparison_df = compare_features(
        baseline, scored, [MODEL], features=features or FEATURES[:1]
    )
    skip_reason = (
        when(col("drifted").isNotNull(), None)
        .when(col("baseline_rows") == 0, "no_baseline")
        .when(~col("feature").isin(list(features)), "not_in_both_inputs")
        .otherwise("no_finite_values")
    )
    report = (
        model_stats.select(MODEL, "baseline_rows", "baseline_source")
        .withColumn(
            "feature", explode(lit(list(dict.fromkeys([*FEATURES, *features]))))
        )
        .join(
            drift.detect_feature_drift(comparison_df, rules), [MODEL, "feature"], "left"
        )
        .select(
            MODEL,
            "feature",
            *_TEST_RESULT_COLUMNS,
            skip_reason.alias("skipped"),
            "baseline_source",
        )
    )
    return write_json(report, output, "drift")
