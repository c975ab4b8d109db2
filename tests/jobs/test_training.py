"""Tests for data preparation, training and the end-to-end model lifecycle."""

from pathlib import Path

import pytest

from modelwatch.jobs import prepare, train
from modelwatch.jobs.inference import run_saved_model_inference
from modelwatch.jobs.lifecycle import run_lifecycle
from modelwatch.jobs.prepare import run_prepare
from modelwatch.operators import training
from modelwatch.operators.metrics import binary_metrics
from modelwatch.settings import GatePolicy, ModelSettings, SplitSettings
from modelwatch.sources.models import load_model
from modelwatch.sources.prepared import load_split
from modelwatch.sources.schemas import BATCHES, REGISTRY, TRAIN
from modelwatch.sources.tables import read_table
from tests.building import (
    INF,
    NAN,
    append_parquet_file,
    write_text_file,
    make_separable_txns,
    make_txn,
)
from tests.comparing import assert_rows, read_json_documents, collect_sorted
from tests.conftest import stopping_before

SMALL_FOREST = ModelSettings(trees=12, max_depth=4)
INVALID_ROWS = [
    make_txn(is_fraud=None),
    make_txn(is_fraud=-1),
    *[make_txn(is_fraud=0, v2=NAN)] * 2,
    make_txn(is_fraud=1, v2=INF),
]


@pytest.fixture
def transactions(spark, tmp_path):
    return append_parquet_file(
        tmp_path / "transactions", TRAIN, make_separable_txns(200) + INVALID_ROWS
    )


def test_prepare_quarantines_invalid_labels_and_overwrites_previous_splits(
    spark, transactions, output
):
    run_prepare(spark, transactions, output, SplitSettings(test_share=0.5))
    split_sizes = run_prepare(spark, transactions, output)
    assert collect_sorted(split_sizes) == [
        ("quarantine", 2, 0, 29),
        ("test", 41, 10, 29),
        ("train", 162, 41, 29),
    ]
    for split in ("train", "test"):
        assert_rows(
            load_split(spark, output, split, ["csv"]),
            collect_sorted(load_split(spark, output, split)),
        )
    missing_counts = {
        entry["column_name"]: entry["missing_count"]
        for entry in read_json_documents(output, "missing_values")
    }
    assert (missing_counts["v2"], missing_counts["is_fraud"], missing_counts["*"]) == (
        2,
        1,
        208,
    )


def test_prepare_computes_statistics_without_extra_scans(
    spark, transactions, output, monkeypatch
):
    scanned_files = []
    dataframe_cls = type(spark.range(0))

    def track_input_files(action):
        return lambda df, *args: scanned_files.extend(df.inputFiles()) or action(
            df, *args
        )

    monkeypatch.setattr(
        dataframe_cls, "collect", track_input_files(dataframe_cls.collect)
    )
    monkeypatch.setattr(prepare, "write_json", track_input_files(prepare.write_json))
    split_sizes = run_prepare(spark, transactions, output, usable_only=True)
    assert [
        file for file in scanned_files if transactions in file or output in file
    ] == []
    assert collect_sorted(split_sizes) == [
        ("quarantine", 5, 1, 29),
        ("test", 40, 10, 29),
        ("train", 160, 40, 29),
    ]
    assert {
        entry["row_count"] for entry in read_json_documents(output, "missing_values")
    } == {205}


def test_prepare_handles_empty_input(spark, tmp_path, output):
    split_sizes = run_prepare(
        spark, append_parquet_file(tmp_path / "empty", TRAIN, []), output
    )
    assert collect_sorted(split_sizes, "split", "row_count") == [
        ("quarantine", 0),
        ("test", 0),
        ("train", 0),
    ]


def test_prepare_rejects_invalid_input_before_writing(spark, tmp_path, output):
    single_fraud_path = append_parquet_file(
        tmp_path / "lonely", TRAIN, make_separable_txns(4)
    )
    with pytest.raises(ValueError, match="class 1 has only one row"):
        run_prepare(spark, single_fraud_path, output)
    with pytest.raises(ValueError, match="lacks required columns: v2,"):
        run_prepare(
            spark, write_text_file(tmp_path / "narrow.csv", "V1,Class", "1,0"), output
        )
    with pytest.raises(FileNotFoundError):
        run_prepare(spark, str(tmp_path / "absent.csv"), output)
    assert not Path(output).exists()


def test_training_is_reproducible_from_csv_fallback(spark, transactions, output):
    (first_run,) = train.run_train(spark, transactions, output, SMALL_FOREST).collect()
    assert (first_run.train_size, first_run.test_size) == (160, 40)
    assert set(first_run.top_features.split(",")[:2]) == {"v1", "amount"}
    (result,) = read_json_documents(output, "result")
    assert result["parameters"]["trees"] == 12 and len(result["importances"]) == 10

    for file in Path(output, "prepared", "binary").rglob("part-*"):
        file.write_text("made up for the test: a damaged file")
    assert train.run_fit(
        spark, f"{output}/prepared", output, SMALL_FOREST
    ).collect() == [first_run]
    assert read_json_documents(output, "result")[0]["run_id"] == result["run_id"]


def test_published_model_and_holdout_reproduce_metrics(
    spark, transactions, tmp_path, output
):
    publish_dir = str(tmp_path / "published")
    result = train.run_quick_train(
        spark, transactions, output, publish_dir, SMALL_FOREST
    )
    model, _ = load_model(spark, f"{publish_dir}/model")
    holdout_metrics = binary_metrics(
        training.score(spark.read.parquet(f"{publish_dir}/holdout"), model)
    )
    assert collect_sorted(result.drop("train_size", "test_size")) == collect_sorted(
        holdout_metrics
    )

    model_paths = [f"{publish_dir}/absent", f"{publish_dir}/model"]
    summary = run_saved_model_inference(
        spark, f"{publish_dir}/holdout", model_paths, str(tmp_path / "scores")
    )
    assert collect_sorted(summary, "model_version", "accuracy") == [
        ("local", holdout_metrics.first().accuracy)
    ]


def test_tracked_training_appends_one_run_per_call(
    spark, transactions, tmp_path, output
):
    args = (
        spark,
        transactions,
        output,
        str(tmp_path / "published"),
        ModelSettings(trees=2),
    )
    train.run_tracked_train(*args)
    row = train.run_tracked_train(
        *args, run_name="second", tags={"team": "risk"}
    ).first()
    assert (row.dataset_rows, row.fraud_rate, row.n_estimators) == (205, 51 / 205, 2)
    runs = spark.read.parquet(f"{output}/runs")
    assert collect_sorted(runs.selectExpr("tags.team")) == [(None,), ("risk",)]
    assert Path(output, "artifacts", "second", "model").is_dir()


def test_resumed_lifecycle_matches_uninterrupted_run(spark, transactions, tmp_path):
    batches_path = append_parquet_file(
        tmp_path / "batches",
        BATCHES,
        [*make_separable_txns(80, seed=1, v5=9.0), make_txn(v1=NAN)],
    )

    def run_pipeline(folder, batch_input=batches_path, model=SMALL_FOREST):
        return run_lifecycle(
            spark, transactions, str(tmp_path / folder), batch_input, model=model
        ).first()

    uninterrupted = run_pipeline("unbroken")
    assert (uninterrupted.model_version, uninterrupted.scored_rows) == ("1", 80)
    assert uninterrupted.drifted_features >= 1

    with stopping_before("registry"):
        run_pipeline("stopped")
    without_batches = run_pipeline(
        "stopped", batch_input=str(tmp_path / "not_there_yet")
    )
    assert (without_batches.model_version, without_batches.scored_rows) == ("1", None)
    assert run_pipeline("stopped") == uninterrupted
    registry = read_table(
        spark, str(tmp_path / "stopped" / "select" / "registry"), REGISTRY
    )
    assert collect_sorted(registry, "version_no") == [(1,)]
    with pytest.raises(ValueError, match="other arguments"):
        run_pipeline("stopped", model=ModelSettings(trees=3))


def test_model_that_fails_gates_is_served_as_local_version(spark, transactions, output):
    unsatisfiable_policy = GatePolicy(minimums={"accuracy": 1.1})
    result = run_lifecycle(
        spark,
        transactions,
        output,
        model=ModelSettings(trees=2),
        policy=unsatisfiable_policy,
    )
    assert result.first().model_version == "local"
