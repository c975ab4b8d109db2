"""Tests for preparation, training and retraining on uploads with user-defined column names."""

from pathlib import Path

from pyspark.sql.functions import udf

from modelwatch.functions.values import as_number
from modelwatch.jobs import own_columns
from modelwatch.jobs.inference import run_inference, run_saved_model_inference
from modelwatch.jobs.own_columns import run_own_columns_training, run_source_preparation
from modelwatch.jobs.retraining import run_upload_retraining
from modelwatch.operators.uploads import Uploads
from modelwatch.settings import GatePolicy, ModelSettings
from modelwatch.sources.schemas import HISTORY, REGISTRY, SCORED
from modelwatch.sources.tables import read_table
from modelwatch.sources.uploads import read_uploads
from tests.building import (
    append_parquet_file,
    write_text_file,
    write_csv_file,
    make_separable_txns,
    metrics,
    make_metric_record,
    make_txn,
    make_model_version,
)
from tests.comparing import read_json_documents, collect_sorted

SMALL_FOREST = ModelSettings(trees=5, max_depth=3)
FEW_FEATURES_POLICY = GatePolicy(min_tracked_features=2, require_approval=False)
CUSTOM_COLUMNS = {"risk.score": "v1", "Basket size": "amount", "Outcome": "is_fraud"}


def read_csv_lines(*path):
    return [
        line
        for part in Path(*path).rglob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_trains_servable_model_on_numeric_columns_of_each_layout(
    spark, tmp_path, output
):
    columns = {"split": "v2", "Note": "model_name", **CUSTOM_COLUMNS}
    first_csv = write_csv_file(
        tmp_path / "in" / "a.csv", columns, make_separable_txns(40)
    )
    write_csv_file(
        tmp_path / "in" / "b.csv",
        {"Basket size": "amount", **columns},
        [*make_separable_txns(20), make_txn(is_fraud="?")],
    )
    write_text_file(
        tmp_path / "in" / "c.csv", "x,y", "1,0", "2,1", "3,2", "too,many,cells"
    )
    result = run_own_columns_training(
        spark,
        str(tmp_path / "in"),
        output,
        policy=FEW_FEATURES_POLICY,
        model=SMALL_FOREST,
    )
    assert [row[:7] for row in collect_sorted(result)] == [
        ("Outcome", "Basket size,Note,risk.score,split", 3, 60, "passed", 48, 12),
        ("y", "x", 1, 3, "failed", None, None),
    ]
    assert collect_sorted(spark.read.parquet(f"{output}/quarantine"), "reason") == [
        ("broken_line",),
        ("invalid_label",),
    ]
    header, *test_lines = read_csv_lines(output, "test")
    assert (header, len(test_lines)) == ("Basket size,risk.score,split,Outcome", 12)

    (report,) = (
        entry
        for entry in read_json_documents(output, "results")
        if entry["status"] == "passed"
    )
    assert (
        report["left_out"] == ["Note"]
        and report["importances"][-1]["feature"] == "split"
    )
    summary = run_saved_model_inference(
        spark, first_csv, [report["model_path"]], str(tmp_path / "scores")
    )
    assert collect_sorted(summary, "scored_rows", "fraud_predictions") == [(40, 10)]


def test_numeric_inference_fully_scans_only_unresolved_columns(
    spark, tmp_path, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda cell: parse_count.add(1) or cell)
    monkeypatch.setattr(
        own_columns, "as_number", lambda cell: as_number(counting_udf(cell))
    )
    write_text_file(
        tmp_path / "in" / "a.csv",
        "a,b,c,d,e,f,late,note,y",
        *["1,2,3,4,5,6,NA,x,0"] * 199,
        ",,,,,,7,x,1",
    )
    uploads = Uploads(read_uploads(spark, str(tmp_path / "in")))
    layouts = own_columns._infer_numeric_features(
        uploads, own_columns._with_layout(uploads.files, None, None)
    )
    assert [(row.features, row.left_out) for row in layouts.collect()] == [
        ([*"abcdef", "late"], ["note"])
    ]
    assert parse_count.value < 3 * 200


def test_upload_retraining_promotes_degraded_model_and_skips_healthy_model(
    spark, tmp_path, output
):
    model_names = ["cards", "healthy"]
    for name in model_names:
        write_csv_file(
            tmp_path / "in" / f"model_name={name}" / "a.csv",
            CUSTOM_COLUMNS,
            make_separable_txns(60),
        )
    scored_txns = [
        make_txn(is_fraud=1, prediction=0),
        make_txn(model_name="healthy", is_fraud=1, prediction=1),
    ]
    records = [
        make_metric_record(i, name, metrics(0.8))
        for i, name in enumerate(model_names * 5)
    ]
    inputs = {
        "uploads": str(tmp_path / "in"),
        "recent": append_parquet_file(tmp_path / "recent", SCORED, scored_txns),
        "history": append_parquet_file(tmp_path / "history", HISTORY, records),
        "registry": append_parquet_file(
            tmp_path / "registry",
            REGISTRY,
            [make_model_version(name, 1, **metrics(0.7)) for name in model_names],
        ),
    }
    features = ("risk.score", "Basket size")
    settings = {
        "target": "Outcome",
        "features": features,
        "policy": FEW_FEATURES_POLICY,
        "model": SMALL_FOREST,
    }
    for _ in range(2):
        result = run_upload_retraining(
            spark, output=output, auto_promote=True, **inputs, **settings
        )
    assert collect_sorted(
        result, "model_name", "status", "train_size", "promotion"
    ) == [
        ("cards", "success", 48, "promoted"),
        ("healthy", "no_action", None, None),
    ]
    registry = read_table(spark, f"{output}/registry", REGISTRY)
    assert collect_sorted(registry, "model_name", "version_no", "tags.role") == [
        ("cards", 1, "archived"),
        ("cards", 2, "champion"),
        ("healthy", 1, "champion"),
    ]
    assert read_table(spark, f"{output}/history", HISTORY).count() == len(records) + 1
    model_paths = f"{output}/registry", f"{output}/forests"
    new_txns = [
        make_txn(v1=-2.0, is_fraud=0),
        make_txn(v1=-2.0, is_fraud=0),
        make_txn(v1=2.0, amount=20.0, is_fraud=1),
    ]
    batch_path = write_csv_file(
        tmp_path / "new.csv", {**CUSTOM_COLUMNS, "Class": "is_fraud"}, new_txns
    )
    summary = run_inference(
        spark,
        batch_path,
        *model_paths,
        str(tmp_path / "scores"),
        "cards",
        features=features,
    )
    assert collect_sorted(
        summary, "model_version", "fraud_predictions", "accuracy"
    ) == [("2", 1, 1.0)]


def test_preparation_preserves_source_columns_and_reports_unlabelled_files_by_name(
    spark, tmp_path, output
):
    records = [f'{i},"a, b",{i % 2}.0' for i in range(10)]
    write_text_file(tmp_path / "in" / "a.csv", "ID,Note,Outcome", *records, "10,NA")
    write_text_file(tmp_path / "in" / "b.csv", "x,Class", "1,0")
    result = run_source_preparation(
        spark, [str(tmp_path / "in")], output, target="Outcome"
    )
    assert collect_sorted(result.drop("file_id")) == [
        ("a.csv", "prepared", 11, 2, 1, 8, 2, 4, 1),
        ("b.csv", "no_target", 1, 0, 2, None, None, None, None),
    ]
    train = read_csv_lines(output, "train")
    test = read_csv_lines(output, "test")
    assert (
        train[0] == test[0] == "ID,Note,Outcome"
        and sorted(train[1:] + test[1:]) == records
    )
    assert collect_sorted(spark.read.parquet(f"{output}/quarantine")) == [
        ("a.csv", 12, "10,NA")
    ]
