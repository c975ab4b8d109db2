"""Folders whose files have differing columns. The damaged lines here are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelwatch.columns import FEATURES, UPLOAD_HEADERS
from modelwatch.jobs.evaluate import run_evaluate
from modelwatch.jobs.inference import run_inference, run_role_champion_inference
from modelwatch.jobs.monitoring import run_monitoring
from modelwatch.jobs.prepare import run_prepare
from modelwatch.jobs.upload_monitoring import run_upload_monitoring
from modelwatch.sources.schemas import FORESTS, HISTORY, HOLDOUT, REGISTRY, TRAIN
from modelwatch.sources.tables import read_table
from tests.building import (
    append_parquet_file,
    write_text_file,
    write_csv_file,
    write_parquet_file,
    make_separable_txns,
    metrics,
    make_metric_record,
    make_stump,
    make_txn,
    make_model_version,
)
from tests.comparing import read_json_documents, collect_sorted

UNLABELLED_COLUMNS = ["model_name", *FEATURES, "prediction"]
LABELLED_COLUMNS = ["is_fraud", "txn_id", *reversed(UNLABELLED_COLUMNS)]


@pytest.fixture
def models(tmp_path):
    registry_path = append_parquet_file(
        tmp_path / "registry", REGISTRY, [make_model_version("cards", 1)]
    )
    return registry_path, append_parquet_file(
        tmp_path / "forests", FORESTS, make_stump("cards", "1")
    )


@pytest.fixture
def history(tmp_path):
    return append_parquet_file(
        tmp_path / "history",
        HISTORY,
        [make_metric_record(n, "cards", metrics(0.9)) for n in range(3)],
    )


def write(path, columns, rows):
    if path.suffix == ".csv":
        return write_csv_file(
            path, {UPLOAD_HEADERS.get(name, name): name for name in columns}, rows
        )
    path.parent.mkdir(exist_ok=True)
    return pq.write_table(pa.Table.from_pylist(rows).select(columns), path)


@pytest.mark.parametrize(
    "unlabelled_name", ["a.parquet", "z.parquet", "a.csv", "z.csv"]
)
def test_unlabelled_file_does_not_drop_labels_from_other_files(
    spark, tmp_path, models, history, unlabelled_name
):
    unlabelled_path = tmp_path / "in" / unlabelled_name
    write(unlabelled_path, UNLABELLED_COLUMNS, [make_txn(prediction=0)])
    write(
        unlabelled_path.with_stem("m"),
        LABELLED_COLUMNS,
        make_separable_txns(8, prediction=0),
    )
    input_dir = str(unlabelled_path.parent)

    if unlabelled_path.stem == "a":
        summary_df = run_inference(spark, input_dir, *models, str(tmp_path / "scores"))
        assert collect_sorted(
            summary_df, "scored_rows", "has_ground_truth", "accuracy"
        ) == [(9, True, 1.0)]
    else:
        class_metrics_df = run_role_champion_inference(
            spark, input_dir, *models, str(tmp_path / "scores")
        )
        assert collect_sorted(class_metrics_df, "class_no", "support") == [
            (0, 6),
            (1, 2),
        ]
    monitoring_df = run_monitoring(
        spark, input_dir, str(tmp_path / "watch"), history=history
    )
    assert collect_sorted(monitoring_df, "batch_rows", "retraining") == [
        (9, "triggered")
    ]


def test_reads_parquet_files_with_different_integer_widths(spark, tmp_path):
    input_dir = append_parquet_file(
        tmp_path / "in", TRAIN, [make_txn(txn_id=2**40, is_fraud=1)]
    )
    int32_table = (
        pa.Table.from_pylist([make_txn()])
        .select(FEATURES)
        .append_column("txn_id", pa.array([7], pa.int32()))
    )
    pq.write_table(int32_table, tmp_path / "in" / "narrow.parquet")
    assert collect_sorted(
        read_table(spark, input_dir, TRAIN), "txn_id", "is_fraud"
    ) == [(7, None), (2**40, 1)]


def test_predictions_preserve_all_columns_from_mixed_parquet_schemas(
    spark, tmp_path, models, output
):
    features = dict.fromkeys(FEATURES, [1.0])
    extra_columns_by_file = {
        "a": {"is_fraud": pa.array([1], pa.int32()), "note": ["x"]},
        "b": {
            "is_fraud": [0],
            "amount": pa.array([2.5], pa.float32()),
            "items": [["a", "b"]],
        },
        "_c": {"is_fraud": [1.0], "note": [3]},
    }
    for name, columns in extra_columns_by_file.items():
        write_parquet_file(tmp_path / "in" / f"{name}.parquet", features | columns)
    summary_df = run_inference(spark, str(tmp_path / "in"), *models, output, "cards")
    assert collect_sorted(summary_df, "scored_rows", "accuracy") == [(3, 2 / 3)]
    predictions_df = spark.read.csv(f"{output}/predictions", header=True, escape='"')
    assert collect_sorted(predictions_df, "amount", "note", "items") == [
        ("1.0", "3", None),
        ("1.0", "x", None),
        ("2.5", None, '["a","b"]'),
    ]


def test_prepare_pads_short_lines_and_quarantines_long_lines(spark, tmp_path, output):
    write(
        tmp_path / "in" / "a.csv",
        LABELLED_COLUMNS,
        make_separable_txns(12, prediction=0),
    )
    header = ",".join(["Class", *(UPLOAD_HEADERS[name] for name in FEATURES)])
    write_text_file(
        tmp_path / "in" / "b.csv",
        header,
        "1" + ",0" * 28,
        "",
        "0" + ",0" * 29,
        "1" + ",0" * 30,
    )
    split_sizes_df = run_prepare(spark, str(tmp_path / "in"), output)
    assert collect_sorted(split_sizes_df, "split", "row_count") == [
        ("quarantine", 1),
        ("test", 3),
        ("train", 11),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert collect_sorted(quarantine_df, "reason", "broken_line") == [
        ("broken_line", "1" + ",0" * 30)
    ]
    with pytest.raises(ValueError, match="b.csv has a line with more fields"):
        read_table(spark, str(tmp_path / "in"), TRAIN)


def test_uploads_are_monitored_from_their_predictions(
    spark, tmp_path, models, history, output
):
    write(
        tmp_path / "in" / "a.csv",
        UNLABELLED_COLUMNS,
        [make_txn(v1=1.0, prediction=0)] * 4,
    )
    write(
        tmp_path / "in" / "b.csv",
        LABELLED_COLUMNS,
        [make_txn(v1=v1, is_fraud=1.0, prediction=0) for v1 in (-1.0, 1.0)],
    )
    write(
        tmp_path / "in" / "model_name=other" / "c.csv",
        UNLABELLED_COLUMNS,
        [make_txn(prediction=0)],
    )
    report_path = write_text_file(tmp_path / "prepared.json", '{"test_size": 2}')
    options = {
        "history": history,
        "fallback_baseline": True,
        "preparation": report_path,
        "model_name": "cards",
    }
    assert collect_sorted(
        run_upload_monitoring(spark, str(tmp_path / "in"), *models, output, **options)
    ) == [
        ("cards", 6, 5, 2, 0.5, 1.0, 0.5, 2 / 3, "triggered"),
        ("other", 0, 0, 0, None, None, None, None, "unchecked"),
    ]
    drift_records = read_json_documents(output, "monitoring", "drift")
    assert {(entry["baseline_source"], entry["n_base"]) for entry in drift_records} == {
        ("first_rows", 2),
        (None, None),
    }


def test_evaluation_reports_corrupt_forests(spark, tmp_path, output):
    nodes = (
        make_stump("cards", "1")
        + make_stump("cards", "2")
        + make_stump("cards", "2", tree=1)[:2]
        + make_stump("cards", "3")[:1]
    )
    forests_path = append_parquet_file(tmp_path / "forests", FORESTS, nodes)
    run_evaluate(
        spark,
        forests_path,
        append_parquet_file(tmp_path / "holdout", HOLDOUT, make_separable_txns(8)),
        output,
    )
    defects_by_version = {
        report["model_version"]: report["damage"]
        for report in read_json_documents(output, "reports")
    }
    assert defects_by_version == {"1": None, "2": ["missing_nodes"]}
    assert [
        entry["reason"] for entry in read_json_documents(output, "not_evaluated")
    ] == ["damaged_forest"]
