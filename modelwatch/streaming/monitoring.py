"""Incremental updates to statistics, metrics and drift reports as scored rows arrive.

Rows can arrive weeks late and must still count in their event-time window, so there is no watermark.
There is no streaming state either: each micro-batch upserts the stored rows of the affected groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelwatch.columns import CORE_METRICS, FEATURES, LABEL, MODEL, PREDICTION, VERSION
from modelwatch.filesystem import join_path
from modelwatch.functions.periods import window_start
from modelwatch.functions.scores import CONFUSION_CELLS, core_metrics, confusion_counts
from modelwatch.functions.values import is_binary
from modelwatch.operators import drift
from modelwatch.operators.distributions import compare_with_packed
from modelwatch.operators.gates import meets_minimums
from modelwatch.operators.quality import STATISTICS, scoring_rates, scoring_sums
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.sorted_values import build_packed_runs
from modelwatch.settings import DriftRules, GatePolicy
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.schemas import HOLDOUT, SCORED
from modelwatch.sources.tables import empty_table, read_table
from modelwatch.streaming.landing import LandingFileSource
from modelwatch.streaming.runtime import MicroBatchLog, RunningAggregateTable

_WINDOW_SCHEMA = {MODEL: "string", "window_start": "timestamp_ntz"}
_DRIFT_REPORT_SCHEMA = {
    **_WINDOW_SCHEMA,
    "features_compared": "bigint",
    "drifted_features": "bigint",
    "dataset_drift": "boolean",
}


def run_statistics_stream(
    spark: SparkSession,
    scored: str,
    output: str,
    window_hours: int = 6,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain prediction and data quality statistics per model and window in the ``windows`` table."""
    source = LandingFileSource(
        spark,
        [(scored, SCORED)],
        max_files,
        lambda df: _with_window_start(df, window_hours),
    )
    windows_table = RunningAggregateTable(
        join_path(output, "windows"),
        source.nothing(),
        [*_WINDOW_SCHEMA],
        scoring_sums(FEATURES),
        scoring_rates(),
    )
    source.drain(windows_table.fold, output, "windows")
    return windows_table.read().select(*_WINDOW_SCHEMA, *STATISTICS)


def run_metrics_stream(
    spark: SparkSession,
    scored: str,
    output: str,
    policy: GatePolicy = GatePolicy(),
    max_files: int | None = None,
) -> DataFrame:
    """Maintain cumulative metrics and the gate result for each served version in the ``metrics`` table."""
    group_keys = [MODEL, VERSION]
    metrics = core_metrics()
    is_labelled = is_binary(LABEL, PREDICTION)
    source = LandingFileSource(
        spark, [(scored, SCORED)], max_files, lambda df: df.filter(is_labelled)
    )
    aggregates = [*confusion_counts(), F.max("scored_at").alias("last_scored_at")]
    derived_columns = {**metrics, "passed": meets_minimums(metrics, policy)}
    metrics_table = RunningAggregateTable(
        join_path(output, "metrics"),
        source.nothing(),
        group_keys,
        aggregates,
        derived_columns,
        {"last_scored_at": F.max},
    )
    source.drain(metrics_table.fold, output, "metrics")
    return metrics_table.read().select(
        *group_keys, *CONFUSION_CELLS, *CORE_METRICS, "passed", "last_scored_at"
    )


def run_drift_stream(
    spark: SparkSession,
    scored: str,
    baseline: str,
    output: str,
    drift_rules: DriftRules = DriftRules(),
    window_hours: int = 6,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain a drift report per model and window in ``drift``, recomputing windows that receive late rows.

    Exact tests need a window's full distribution, which is too large for streaming state. Features
    are therefore archived in ``window_rows``, partitioned by day, and each micro-batch recomputes
    only the affected windows, reading just their partitions. The baseline is sorted once per run.
    """
    packed_baseline = build_packed_runs(
        read_table(spark, baseline, HOLDOUT, spread=True), [MODEL], FEATURES
    )
    archive_schema = {
        **_WINDOW_SCHEMA,
        **dict.fromkeys(FEATURES, "double"),
        "day": "date",
    }
    archive = MicroBatchLog(
        spark, join_path(output, "window_rows"), archive_schema, partition_by=["day"]
    )
    reports_table = KeyedTable(
        join_path(output, "drift"),
        list(_WINDOW_SCHEMA),
        empty_table(spark, _DRIFT_REPORT_SCHEMA),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = batch_df.withColumn(
            "day", col("window_start").cast("date")
        ).select(*archive_schema)
        new_df = archive.append(features_df.hint("rebalance", "day"), batch_id)
        affected_windows = LookupTable(new_df.select(*_WINDOW_SCHEMA).distinct())
        days_df = affected_windows.rows.select(
            col("window_start").cast("date")
        ).distinct()
        archived_df = archive.read().filter(
            col("day").isin([day for (day,) in days_df.collect()])
        )
        comparison_df = compare_with_packed(
            affected_windows.attach(packed_baseline, [MODEL], "left_semi"),
            affected_windows.attach(archived_df, list(_WINDOW_SCHEMA), "left_semi"),
            by=[MODEL],
            periods=["window_start"],
        )
        feature_drift_df = drift.detect_feature_drift(comparison_df, drift_rules)
        reports_table.upsert(
            drift.dataset_drift(feature_drift_df, list(_WINDOW_SCHEMA), drift_rules),
            batch_id,
        )

    source = LandingFileSource(
        spark,
        [(scored, SCORED)],
        max_files,
        lambda df: _with_window_start(df, window_hours),
    )
    source.drain(process_batch, output, "drift")
    return reports_table.read()


def _with_window_start(df: DataFrame, hours: int) -> DataFrame:
    timestamped_df = df.filter(col("txn_ts").isNotNull())
    return timestamped_df.withColumn("window_start", window_start("txn_ts", hours))
