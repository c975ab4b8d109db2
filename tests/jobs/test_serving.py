"""Tests for evaluation, inference and monitoring of stored models."""

import pytest

from modelwatch.jobs.evaluate import run_evaluate
from modelwatch.jobs.inference import run_inference, run_role_champion_inference
from modelwatch.jobs.monitoring import (
    run_drift_report,
    run_metric_recording,
    run_monitoring,
)
from modelwatch.sources.schemas import (
    BATCHES,
    FORESTS,
    HISTORY,
    HOLDOUT,
    REGISTRY,
    SCORED,
)
from modelwatch.sources.tables import read_table
from tests.building import (
    NAN,
    at,
    append_parquet_file,
    write_text_file,
    make_separable_txns,
    metrics,
    make_metric_record,
    make_stump,
    make_txn,
    make_model_version,
)
from tests.comparing import read_json_documents, collect_sorted


@pytest.fixture
def models(spark, tmp_path):
    """Return the registry and forests table paths. One champion has no stored forest."""
    versions = [
        make_model_version("cards", 1),
        make_model_version("cards", 2, status="staging"),
        make_model_version("lost", 1),
    ]
    nodes = [
        *make_stump("cards", "1"),
        *make_stump("cards", "2", 10, 0),
        *make_stump("lost", "local"),
    ]
    return append_parquet_file(
        tmp_path / "registry", REGISTRY, versions
    ), append_parquet_file(tmp_path / "forests", FORESTS, nodes)


def test_evaluation_reports_gate_results_skipped_models_and_invalid_rows(
    spark, tmp_path, models, output
):
    rows = [
        *make_separable_txns(8),
        make_txn(is_fraud=0, v1=NAN),
        make_txn(is_fraud=2),
        make_txn(is_fraud=0, model_name="bare"),
    ]
    result = run_evaluate(
        spark,
        models[1],
        append_parquet_file(tmp_path / "holdout", HOLDOUT, rows),
        output,
    )
    assert collect_sorted(
        result, "model_version", "test_rows", "status", "roc_auc"
    ) == [
        ("1", 8, "passed", 1.0),
        ("2", 8, "failed", 0.0),
    ]
    (passing_report,) = [
        report
        for report in read_json_documents(output, "reports")
        if report["promotion_eligible"]
    ]
    assert passing_report["confusion_matrix"] == [[6, 0], [0, 2]]
    assert passing_report["metric_checks"][0]["delta"] == pytest.approx(0.4)
    assert (
        len(passing_report["feature_importance"]) == 10
        and not passing_report["gates"]["auto_promotable"]
    )
    skip_reasons = {
        entry["model_name"]: entry["reason"]
        for entry in read_json_documents(output, "not_evaluated")
    }
    assert skip_reasons == {"lost": "no_usable_test_rows", "bare": "no_stored_forest"}
    quarantine_reasons = collect_sorted(
        spark.read.parquet(f"{output}/quarantine"), "reason"
    )
    assert quarantine_reasons == [("invalid_label",), ("unusable_features",)]


def test_rescoring_batch_overwrites_only_its_own_outputs(
    spark, tmp_path, models, output
):
    rows = [
        make_txn(v1=1.0, is_fraud=1),
        make_txn(v1=NAN),
        make_txn(batch_id=2, model_name="unknown"),
    ]
    summaries = run_inference(
        spark, append_parquet_file(tmp_path / "monday", BATCHES, rows), *models, output
    )
    assert collect_sorted(summaries) == [
        (1, "cards", "1", 2, 1, 1, 100.0, True, 1.0),
        (2, "unknown", None, 1, 0, 0, None, False, None),
    ]
    reasons = [entry["reason"] for entry in read_json_documents(output, "quarantine")]
    assert reasons == ["unusable_features", "no_model"]

    corrected_rows = [rows[0], make_txn(v1=-1.0)]
    run_inference(
        spark,
        append_parquet_file(tmp_path / "tuesday", BATCHES, corrected_rows),
        *models,
        output,
    )
    predictions = read_table(spark, f"{output}/predictions", SCORED)
    prediction_rows = collect_sorted(predictions, "batch_id", "prediction", "txn_ts")
    assert prediction_rows == [(1, 0, at()), (1, 1, at()), (2, None, at())]
    assert [entry["reason"] for entry in read_json_documents(output, "quarantine")] == [
        "no_model"
    ]
    labelled, unlabelled = read_json_documents(output, "summaries")
    assert labelled["classification_report"]["1"]["support"] == 1
    assert unlabelled["classification_report"] is None


def test_role_champion_inference_has_no_fallback_model(spark, tmp_path, models, output):
    rows = [
        make_txn(v1=-1.0),
        make_txn(model_name="lost"),
        make_txn(model_name="unknown"),
    ]
    report = run_role_champion_inference(
        spark, append_parquet_file(tmp_path / "in", BATCHES, rows), *models, output
    )
    assert collect_sorted(report) == [
        ("cards", label, 2, label, 0, None, None, None) for label in (0, 1)
    ]
    errors = {
        entry["model_name"]: entry["error"]
        for entry in read_json_documents(output, "errors")
    }
    assert errors == {"lost": "forest_not_stored", "unknown": "no_champion"}
    assert (
        collect_sorted(spark.read.parquet(f"{output}/champions"), "model_version")
        == [("2",)] * 3
    )


def test_monitoring_reads_csv_and_reports_drift_skip_reasons(spark, tmp_path, output):
    lines = [f"cards,{100 + n},NA,1,0" for n in range(30)] + ["new,1,1,,1"]
    scored_path = write_text_file(
        tmp_path / "scored.csv", "model_name,V1,V2,Class,prediction", *lines
    )
    baseline_path = append_parquet_file(
        tmp_path / "baseline", HOLDOUT, make_separable_txns(40)
    )
    history_path = append_parquet_file(
        tmp_path / "history",
        HISTORY,
        [make_metric_record(n, "cards", metrics(0.8)) for n in range(3)],
    )

    result = run_monitoring(spark, scored_path, output, baseline_path, history_path)
    assert collect_sorted(result) == [
        ("cards", 30, 0, 40, 1, "triggered"),
        ("new", 1, 1, 0, 0, "unchecked"),
    ]
    skip_reasons = {
        (e["model_name"], e["feature"]): e["skipped"]
        for e in read_json_documents(output, "drift")
    }
    cards_reasons = [skip_reasons["cards", feature] for feature in ("v1", "v2", "v3")]
    assert cards_reasons == [None, "no_finite_values", "not_in_both_inputs"]
    assert skip_reasons["new", "v1"] == "no_baseline"
    (summary,) = [
        entry
        for entry in read_json_documents(output, "summaries")
        if entry["degradation"]
    ]
    assert summary["degradation"]["changes"]["f1_score"]["percentage_change"] == -100

    fallback_result = run_monitoring(spark, scored_path, output, fallback_baseline=True)
    assert collect_sorted(fallback_result, "baseline_rows", "retraining") == [
        (0, "unchecked"),
        (15, "not_needed"),
    ]


def test_drift_report_requires_both_inputs_and_prediction_column(
    spark, tmp_path, output
):
    unscored_path = write_text_file(
        tmp_path / "unscored.csv", "model_name,V1", "cards,1"
    )
    scored_path = write_text_file(
        tmp_path / "scored.csv", "model_name,V1,prediction", "cards,2,0"
    )
    with pytest.raises(ValueError, match="prediction"):
        run_drift_report(spark, unscored_path, unscored_path, output)
    with pytest.raises(FileNotFoundError):
        run_drift_report(spark, scored_path, str(tmp_path / "absent"), output)
    report = run_drift_report(
        spark, scored_path, unscored_path, output, histograms=True
    )
    assert collect_sorted(report, "feature", "test_name", "dataset_drift") == [
        ("v1", "z", False)
    ]
    assert len(read_json_documents(output, "histograms")) == 10


def test_metric_recording_upserts_daily_records(spark, tmp_path, output):
    true_positive, false_negative = (
        make_txn(is_fraud=1, prediction=p, fraud_probability=float(p)) for p in (1, 0)
    )
    scored_path = append_parquet_file(tmp_path / "scored", SCORED, [true_positive])
    assert collect_sorted(
        run_metric_recording(spark, scored_path, output), "seq", "recall"
    ) == [(1, 1.0)]
    append_parquet_file(
        tmp_path / "scored",
        SCORED,
        [false_negative, {**false_negative, "scored_at": at(days=2)}],
    )
    assert collect_sorted(
        run_metric_recording(spark, scored_path, output), "seq", "recall"
    ) == [(1, 0.5), (2, 0.0)]
