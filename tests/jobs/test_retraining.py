"""Tests for retraining deployed models."""

import pytest

from modelwatch.jobs.inference import run_inference
from modelwatch.jobs.refitting import backtest_weekly_refits
from modelwatch.jobs.retraining import run_refit_promotion, run_retraining
from modelwatch.operators import training
from modelwatch.settings import ModelSettings
from modelwatch.sources.schemas import BATCHES, FORESTS, HISTORY, REGISTRY, SCORED
from modelwatch.sources.tables import read_table
from tests.building import (
    NAN,
    at,
    append_parquet_file,
    make_df,
    make_separable_txns,
    metrics,
    make_metric_record,
    make_stump,
    make_txn,
    make_model_version,
)
from tests.comparing import read_json_documents, collect_sorted
from tests.conftest import stopping_before

SMALL_FOREST = ModelSettings(trees=12, max_depth=4)


@pytest.mark.parametrize(
    "model", [SMALL_FOREST, ModelSettings("boosted", trees=2, max_depth=2)]
)
def test_retrains_degraded_models_even_if_one_fails(
    spark, tmp_path, output, monkeypatch, model
):
    """Only boosted trees make a per-model ``fit`` call that can raise. Both algorithms fail on too few rows."""
    is_boosted = model.algorithm == "boosted"
    row_counts = {"degraded": 200, "cursed": 20, "too_few": 4, "young": 8}
    rows = [
        row
        for name, n in row_counts.items()
        for row in make_separable_txns(n, model_name=name, prediction=0)
    ]
    rows += [
        make_txn(model_name="healthy", is_fraud=1, prediction=1),
        make_txn(model_name="unlabelled"),
    ]
    history_model_names = [
        "degraded",
        "cursed",
        "too_few",
        "healthy",
        "unlabelled",
    ] * 5 + ["young"] * 4
    records = [
        make_metric_record(i, name, metrics(0.8))
        for i, name in enumerate(history_model_names)
    ]
    history_path = append_parquet_file(tmp_path / "history", HISTORY, records)
    recent_path = append_parquet_file(tmp_path / "recent", SCORED, rows)

    def fit_with_injected_failure(train_df, *args, original_fit=training.fit):
        if train_df.first().model_name == "cursed":
            raise ValueError("made up for the test")
        return original_fit(train_df, *args)

    monkeypatch.setattr(training, "fit", fit_with_injected_failure)
    for _ in range(2):
        result = run_retraining(spark, recent_path, history_path, output, model=model)
    assert collect_sorted(
        result, "model_name", "status", "train_size", "test_size"
    ) == [
        (
            ("cursed", "failed", None, None)
            if is_boosted
            else ("cursed", "success", 16, 4)
        ),
        ("degraded", "success", 160, 40),
        ("healthy", "no_action", None, None),
        ("too_few", "failed", None, None),
        ("unlabelled", "no_action", None, None),
        ("young", "no_action", None, None),
    ]
    assert result.filter("new_roc_auc > 0.95").count() == (1 if is_boosted else 2)
    new_records = read_table(spark, f"{output}/history", HISTORY).filter(
        "environment = 'staging'"
    )
    retrained_models = ["degraded"] if is_boosted else ["cursed", "degraded"]
    assert collect_sorted(new_records, "record_id", "model_name", "model_version") == [
        (record_id, name, "retrained")
        for record_id, name in enumerate(retrained_models, start=29)
    ]
    errors = {entry["error"] for entry in read_json_documents(output, "results")}
    assert ("made up for the test" in errors) == is_boosted


def test_skips_retraining_when_no_model_has_degraded(spark, tmp_path, output):
    recent_path = append_parquet_file(
        tmp_path / "recent", SCORED, [make_txn(is_fraud=1, prediction=1)]
    )
    result = run_retraining(
        spark,
        recent_path,
        append_parquet_file(tmp_path / "history", HISTORY, []),
        output,
    )
    assert collect_sorted(result) == [("cards", "no_action", None, None, None, None)]


def test_refit_promotion_saves_forest_before_updating_registry(spark, tmp_path, output):
    noise_txns = [
        make_txn(model_name="noise", is_fraud=int(n % 4 == 0), txn_id=n)
        for n in range(40)
    ]
    inputs = {
        "recent": append_parquet_file(
            tmp_path / "recent",
            SCORED,
            make_separable_txns(200, signal="v2") + noise_txns,
        ),
        "registry": append_parquet_file(
            tmp_path / "registry",
            REGISTRY,
            [
                make_model_version("cards", 1, **metrics(0.7)),
                make_model_version("noise", 4),
            ],
        ),
        "forests": append_parquet_file(
            tmp_path / "forests", FORESTS, make_stump("cards", "1")
        ),
    }
    with stopping_before("registry"):
        run_refit_promotion(spark, output=output, model=SMALL_FOREST, **inputs)
    forests = read_table(spark, f"{output}/forests", FORESTS)
    assert collect_sorted(forests.select("model_version").distinct()) == [
        ("1",),
        ("2",),
    ]

    for _ in range(2):
        result = run_refit_promotion(spark, output=output, model=SMALL_FOREST, **inputs)
        statuses = collect_sorted(result, "model_name", "champion_version", "status")
        assert statuses == [("cards", 1, "promoted"), ("noise", 4, "gate_failed")]

    batches_path = append_parquet_file(
        tmp_path / "batches", BATCHES, make_separable_txns(60, signal="v2", seed=1)
    )
    summary = run_inference(
        spark,
        batches_path,
        f"{output}/registry",
        f"{output}/forests",
        f"{tmp_path}/scores",
    )
    assert summary.filter("model_version = '2' AND accuracy > 0.9").count() == 1
    with pytest.raises(ValueError, match="only random forests"):
        run_refit_promotion(
            spark, output=output, model=ModelSettings("boosted"), **inputs
        )


def test_rerun_reports_registered_metrics_after_new_data_for_other_models(
    spark, tmp_path, output
):
    noisy_txns = [
        {**row, "is_fraud": row["is_fraud"] ^ (row["txn_id"] % 23 == 0)}
        for row in make_separable_txns(300, prediction=0)
    ]
    records = [
        make_metric_record(i, name, metrics(0.8))
        for i, name in enumerate(["cards", "other"] * 5)
    ]
    history_path = append_parquet_file(tmp_path / "history", HISTORY, records)
    reported_results = set()
    for batch in (
        noisy_txns,
        make_separable_txns(100, model_name="other", prediction=0),
    ):
        recent_path = append_parquet_file(tmp_path / "recent", SCORED, batch)
        result = run_retraining(
            spark,
            recent_path,
            history_path,
            output,
            model=SMALL_FOREST,
            auto_promote=True,
        )
        reported_results |= set(
            collect_sorted(
                result.filter("model_name = 'cards'"), "new_f1_score", "promotion"
            )
        )
    registry = read_table(spark, f"{output}/registry", REGISTRY).filter(
        "model_name = 'cards'"
    )
    assert [
        (float(f1_score), "promoted")
        for (f1_score,) in collect_sorted(registry, "tags.f1_score")
    ] == list(reported_results)


def test_backtest_trains_only_on_earlier_weeks(spark):
    non_fraud_txns = [
        {**row, "is_fraud": 0}
        for row in make_separable_txns(20, prediction=0, scored_at=at(days=6))
    ]
    later_txns = [
        row
        for day in (7, 21)
        for row in make_separable_txns(
            200, seed=day, prediction=0, scored_at=at(days=day)
        )
    ]
    invalid_txns = [
        make_txn(is_fraud=1, prediction=None),
        make_txn(is_fraud=1, prediction=1, v1=NAN),
    ]
    scored = make_df(spark, SCORED, non_fraud_txns + later_txns + invalid_txns)
    second_week, fourth_week = collect_sorted(
        backtest_weekly_refits(scored, SMALL_FOREST)
    )
    assert second_week == (at(days=7).date(), 20, 200, 0.0, 0.0, 0.5)
    assert (
        fourth_week[:4] == (at(days=21).date(), 220, 200, 0.0) and fourth_week[5] > 0.95
    )
