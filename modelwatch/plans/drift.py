"""Queries that measure drift between production data and each model's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelwatch.columns import MODEL
from modelwatch.functions.periods import with_week_start
from modelwatch.operators import drift, profiles, value_counts
from modelwatch.operators.distributions import compare_features
from modelwatch.operators.forests import StoredForests
from modelwatch.sources.schemas import BATCHES, FORESTS, HOLDOUT, RUNS, SCORED, Table
from modelwatch.sources.tables import load

_SIZES = ["n_base", "n_cur"]
_MODEL_WEEK = [MODEL, "week_start"]


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact normalized Wasserstein distance from its baseline, per model."""
    drift_stats = compare_features(
        *_load_baseline_and_current(spark, data_dir, SCORED), [MODEL]
    )
    return drift_stats.select(
        MODEL, "feature", *_SIZES, "area", *drift.distance_drift_columns("wasserstein")
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each feature of the new batches, per model."""
    drift_stats = compare_features(
        *_load_baseline_and_current(spark, data_dir, BATCHES), [MODEL]
    )
    return drift_stats.select(
        MODEL, "feature", *_SIZES, *drift.significance_drift_columns(drift.ks_test())
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly Jensen-Shannon distance for features with at most five distinct values."""
    return _compare_low_cardinality_by_week(spark, data_dir, max_levels=5).select(
        *_MODEL_WEEK,
        "feature",
        "levels",
        *_SIZES,
        *drift.distance_drift_columns("jensen_shannon"),
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weekly chi-square goodness-of-fit test on features with three to five distinct values."""
    drift_stats = _compare_low_cardinality_by_week(
        spark, data_dir, max_levels=5
    ).filter(col("levels") >= 3)
    test_columns = drift.significance_drift_columns(drift.chi_square_test())
    return drift_stats.select(*_MODEL_WEEK, "feature", "levels", *_SIZES, *test_columns)


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weekly two-proportion z-test of each binary feature against the baseline."""
    drift_stats = _compare_low_cardinality_by_week(spark, data_dir, max_levels=2)
    test_columns = drift.significance_drift_columns(drift.z_test())
    return drift_stats.select(
        *_MODEL_WEEK, "feature", *_SIZES, "share_base", "share_cur", *test_columns
    )


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baseline and current histograms for drift charts, with ten shared bins per feature."""
    return profiles.shared_histograms(
        *_load_baseline_and_current(spark, data_dir, SCORED), [MODEL]
    )


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each model and week in which too many features drift or the mean shift is too large."""
    return drift.drift_alerts(_compare_by_week(spark, data_dir), _MODEL_WEEK)


def drift_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start of each feature's current run of consecutive drifted weeks."""
    onsets = drift.drift_onset(_compare_by_week(spark, data_dir), [MODEL], "week_start")
    return onsets.withColumnsRenamed(
        {
            "periods_measured": "weeks_measured",
            "periods_drifted": "weeks_drifted",
            "onset": "onset_week",
        }
    )


def drift_wasserstein_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's normalized Wasserstein distance per scored batch."""
    baseline, current = _load_baseline_and_current(spark, data_dir, SCORED)
    estimates = value_counts.approximate_wasserstein(
        baseline, current, [MODEL], ["batch_id"]
    )
    return estimates.withColumn("drifted", drift.exceeds_drift_threshold("distance"))


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's Kolmogorov-Smirnov statistic per model and day."""
    baseline, current = _load_baseline_and_current(spark, data_dir, SCORED)
    daily = current.withColumn("txn_date", col("txn_ts").cast("date")).dropna(
        subset="txn_ts"
    )
    return drift.approximate_ks(baseline, daily, [MODEL], ["txn_date"])


def merchant_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each merchant's new and historical transaction amounts."""
    baseline, current = (
        load(spark, data_dir, table).filter(col("merchant_id").isNotNull())
        for table in (SCORED, BATCHES)
    )
    drift_stats = compare_features(
        baseline, current, ["merchant_id"], features=["amount"]
    )
    distance_columns = drift.distance_drift_columns("wasserstein")
    return drift_stats.select("merchant_id", *_SIZES, "ks_statistic", *distance_columns)


def candidate_drift_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the drift in the new batches by each candidate model's feature importances."""
    drift_stats = compare_features(
        *_load_baseline_and_current(spark, data_dir, BATCHES), [MODEL]
    )
    return drift.drift_exposure(load(spark, data_dir, RUNS), drift_stats)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored forest's scores on new batches and on its baseline. No labels are needed."""
    forests = StoredForests(load(spark, data_dir, FORESTS))
    return drift.score_drift(
        *_load_baseline_and_current(spark, data_dir, BATCHES), forests
    )


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str, current: Table
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, HOLDOUT, spread=True), load(
        spark, data_dir, current, spread=True
    )


def _compare_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, current = _load_baseline_and_current(spark, data_dir, SCORED)
    return compare_features(baseline, with_week_start(current), [MODEL], ["week_start"])


def _compare_low_cardinality_by_week(
    spark: SparkSession, data_dir: str, max_levels: int
) -> DataFrame:
    baseline = load(spark, data_dir, HOLDOUT)
    current = with_week_start(load(spark, data_dir, SCORED))
    return value_counts.compare_low_cardinality_features(
        baseline, current, [MODEL], ["week_start"], max_levels=max_levels
    )
