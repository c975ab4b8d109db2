"""Check approximate and model-dependent named queries against their accuracy guarantees."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from modelwatch.columns import DEFAULT_MODEL
from modelwatch.operators.forests import StoredForests, score_with_every_forest
from modelwatch.operators.metrics import roc_auc
from modelwatch.plans import (
    drift,
    drift_sql,
    jobs,
    performance,
    quality,
    scoring,
    splits,
    storage,
)
from modelwatch.plans.shared_sql import (
    ALL_FINITE,
    WEEK_START,
    unpivot_finite_features,
    roc_auc_by,
)
from modelwatch.sources.schemas import HOLDOUT
from modelwatch.sources.tables import load
from tests.comparing import assert_matches_sql, collect_sorted, run_sql


def test_approx_drift_is_within_tolerance(spark, medium_data):
    ks_df = drift.drift_ks_approx(spark, medium_data)
    assert_matches_sql(
        ks_df, drift_sql.EXACT_KS_PER_DAY, medium_data, {"statistic": 0.004}
    )
    wasserstein_df = drift.drift_wasserstein_approx(spark, medium_data)
    _, exact_rows = run_sql(drift_sql.EXACT_WASSERSTEIN_PER_BATCH, medium_data)
    estimates = {row[:5]: row[5] for row in collect_sorted(wasserstein_df)}
    assert len(estimates) == len(exact_rows)
    assert all(
        abs(estimates[row[:5]] - row[5]) <= 0.01 + 0.005 * row[5] for row in exact_rows
    )


def test_approx_roc_auc_is_within_tolerance(spark, medium_data):
    weekly_sql = f"(SELECT *, {WEEK_START} AS week_start FROM scored_txns WHERE txn_ts IS NOT NULL)"
    exact_sql = f"FROM {roc_auc_by(weekly_sql, 'model_name, week_start')}"
    approx_df = performance.roc_auc_approx(spark, medium_data)
    assert_matches_sql(approx_df, exact_sql, medium_data, {"roc_auc": 0.002})


def test_approx_quantiles_are_exact_when_group_fits_in_sketch(spark, medium_data):
    exact_sql = f"""
        SELECT model_name, feature, count(*) AS n, quantile_disc(x, 0.5) AS q50, max(x) AS max_value
        FROM {unpivot_finite_features("scored_txns", "model_name")} GROUP BY ALL"""
    current_df = quality.feature_quantiles_approx(spark, medium_data).filter(
        "side = 'current'"
    )
    assert_matches_sql(
        current_df.select("model_name", "feature", "n", "q50", "max_value"),
        exact_sql,
        medium_data,
    )


def test_splits_hold_out_exactly_20_percent(spark, medium_data):
    count_exprs = [
        F.count("*").alias("n"),
        count_if(col("split") == "test").alias("held_out"),
    ]
    counts_sql = "count(*) AS n, (n + 4) // 5 AS held_out"
    random_counts_df = splits.random_split(spark, medium_data).agg(*count_exprs)
    assert_matches_sql(
        random_counts_df, f"SELECT {counts_sql} FROM train_txns", medium_data
    )
    stratified_counts_df = (
        splits.stratified_split(spark, medium_data)
        .groupBy("model_name")
        .agg(*count_exprs)
    )
    labelled_sql = f"SELECT model_name, {counts_sql} FROM scored_txns WHERE is_fraud IN (0, 1) GROUP BY 1"
    assert_matches_sql(stratified_counts_df, labelled_sql, medium_data)


def test_trained_forest_meets_min_holdout_roc_auc(spark, medium_data):
    valid_count_sql = (
        f"SELECT count(*) FROM train_txns WHERE is_fraud IN (0, 1) AND {ALL_FINITE}"
    )
    _, [(count,)] = run_sql(valid_count_sql, medium_data)
    result = jobs.train_job(spark, medium_data).first()
    assert (result.test_size, result.train_size) == (-(-count // 5), count * 4 // 5)
    assert result.roc_auc >= 0.85


@pytest.mark.parametrize(
    ("query", "least"),
    [(scoring.forest_fit_score, 0.7), (scoring.boosted_fit_score, 0.85)],
)
def test_fitted_models_meet_min_roc_auc_on_unseen_data(
    spark, medium_data, query, least
):
    assert roc_auc(query(spark, medium_data)).first().roc_auc >= least


def test_trained_forest_can_be_served_from_node_table(spark, medium_data):
    forests = StoredForests(scoring.forest_train(spark, medium_data))
    holdout_df = load(spark, medium_data, HOLDOUT).withColumn(
        "model_name", lit(DEFAULT_MODEL)
    )
    assert roc_auc(score_with_every_forest(holdout_df, forests)).first().roc_auc >= 0.9


def test_model_round_trip_preserves_scores(spark, medium_data):
    scores_df = storage.model_roundtrip(spark, medium_data)
    mismatch_condition = (
        "NOT probability_before <=> probability_after OR loaded_from != 'fallback'"
    )
    assert scores_df.filter(mismatch_condition).count() == 0
    reloaded_scores_df = scores_df.withColumnRenamed(
        "probability_after", "fraud_probability"
    )
    assert roc_auc(reloaded_scores_df).first().roc_auc >= 0.9
