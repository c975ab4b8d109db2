"""Tests that forest training jobs meet model quality thresholds with their production settings."""

import pytest

from modelwatch.columns import CORE_METRICS
from modelwatch.operators import grouped_forests, training
from modelwatch.plans import jobs, scoring, streams
from modelwatch.settings import ModelSettings

DEFAULT_MODEL_SETTINGS = ModelSettings(
    "forest", trees=100, max_depth=10, seed=42, sample_rows=0
)


@pytest.fixture
def fitted(monkeypatch):
    """Capture the distinct model settings used for training during the test."""
    used_settings = set()
    classifier_for = training.classifier_for
    monkeypatch.setattr(
        training,
        "classifier_for",
        lambda settings: used_settings.add(settings) or classifier_for(settings),
    )
    grow_forests = grouped_forests.grow_forests
    monkeypatch.setattr(
        grouped_forests,
        "grow_forests",
        lambda *args: used_settings.add(args[-1]) or grow_forests(*args),
    )
    return used_settings


def holds_out_a_fifth(row):
    return row.test_size == -(-(row.train_size + row.test_size) // 5)


@pytest.mark.parametrize(
    ("query", "settings"),
    [
        (jobs.quick_train_job, ModelSettings(max_depth=30)),
        (jobs.tracked_train_job, DEFAULT_MODEL_SETTINGS),
    ],
)
def test_basic_training_jobs(spark, medium_data, fitted, query, settings):
    result = query(spark, medium_data).first()
    assert fitted == {settings}
    assert holds_out_a_fifth(result) and result.f1_score >= 0.5


def test_lifecycle_job(spark, medium_data, fitted):
    result = jobs.lifecycle_job(spark, medium_data).first()
    assert fitted == {DEFAULT_MODEL_SETTINGS}
    assert holds_out_a_fifth(result) and result.roc_auc >= 0.85


def test_retrain_job(spark, medium_data, fitted):
    results_df = jobs.retrain_job(spark, medium_data)
    refits = results_df.filter("status = 'success'").orderBy("train_size").collect()
    assert fitted == {DEFAULT_MODEL_SETTINGS}
    assert all(map(holds_out_a_fifth, refits)) and refits[-1].new_roc_auc >= 0.85


def test_refit_promotion_job(spark, medium_data, fitted):
    results = (
        jobs.refit_promotion_job(spark, medium_data).orderBy("train_size").collect()
    )
    assert fitted == {DEFAULT_MODEL_SETTINGS}
    assert all(map(holds_out_a_fifth, results)) and results[-1].roc_auc >= 0.85
    assert all(
        (row.status == "gate_failed") == any(row[name] < 0.6 for name in CORE_METRICS)
        for row in results
    )


def test_upload_retrain_job(spark, large_data, fitted):
    results_df = jobs.upload_retrain_job(spark, large_data)
    refits = results_df.filter("status = 'success'").orderBy("train_size").collect()
    assert fitted == {DEFAULT_MODEL_SETTINGS}
    assert all(map(holds_out_a_fifth, refits)) and refits[-1].f1_score >= 0.5


def test_own_columns_train_job(spark, large_data, fitted):
    results_df = jobs.own_columns_train_job(spark, large_data)
    schema_results = (
        results_df.filter("status != 'failed'").orderBy("train_size").collect()
    )
    assert fitted == {DEFAULT_MODEL_SETTINGS}
    assert (
        all(map(holds_out_a_fifth, schema_results))
        and schema_results[-1].roc_auc >= 0.85
    )


def test_adaptive_refit_job(spark, large_data, fitted):
    refits = (
        jobs.adaptive_refit_job(spark, large_data)
        .filter("status = 'success'")
        .collect()
    )
    auc_scores = [
        row.roc_auc
        for row in refits
        if row.roc_auc is not None and row.usable_rows >= 100
    ]
    assert fitted == {DEFAULT_MODEL_SETTINGS}
    assert (
        all(map(holds_out_a_fifth, refits))
        and len(auc_scores) >= 10
        and sum(auc_scores) / len(auc_scores) >= 0.7
    )


def test_weekly_backtest(spark, medium_data, fitted):
    weeks = (
        scoring.weekly_refit_backtest(spark, medium_data)
        .orderBy("week_start")
        .collect()
    )
    assert fitted == {DEFAULT_MODEL_SETTINGS}
    assert all(
        next_week.train_size == week.train_size + week.test_size
        for week, next_week in zip(weeks, weeks[1:])
    )
    assert weeks[-1].refit_roc_auc >= 0.7


def test_continuous_retraining_promotes_only_refits_that_pass_gate(
    spark, medium_data, fitted
):
    refit_log = (
        streams.continuous_retraining(spark, medium_data)
        .filter("new_f1_score IS NOT NULL")
        .collect()
    )
    assert fitted == {DEFAULT_MODEL_SETTINGS}
    assert refit_log and all(
        row.action == "gate_failed" or row.new_f1_score >= 0.6 for row in refit_log
    )
