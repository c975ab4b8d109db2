"""Tests for scoring, evaluation, monitoring and refitting on arbitrary schemas. Malformed data is synthetic."""

import csv
from pathlib import Path

import pyarrow as pa
import pytest

from modelwatch.columns import FEATURES
from modelwatch.jobs.evaluate import run_evaluate
from modelwatch.jobs.mixed_batches import run_mixed_inference
from modelwatch.jobs.monitoring import run_monitoring
from modelwatch.jobs.own_columns import run_own_columns_training
from modelwatch.jobs.own_drift import run_own_columns_drift
from modelwatch.jobs.own_evaluation import run_own_features_evaluation
from modelwatch.jobs.prepared_refits import run_prepared_refit, run_upload_split
from modelwatch.operators.uploads import FEATURE_HEADERS
from modelwatch.settings import GatePolicy, ModelSettings
from modelwatch.sources.schemas import FORESTS, HISTORY
from modelwatch.sources.tables import read_table
from tests.building import (
    NAN,
    append_parquet_file,
    write_text_file,
    write_csv_file,
    write_parquet_file,
    make_separable_txns,
    make_stump,
)
from tests.comparing import read_json_documents, collect_sorted

SMALL_FOREST = ModelSettings(trees=8, max_depth=2)
ONE_FEATURE_POLICY = GatePolicy(min_tracked_features=1)
CUSTOM_COLUMNS = {
    "risk.score": "v1",
    "Basket size": "amount",
    "noise": "v2",
    "Outcome": "is_fraud",
}
HEADER = ",".join(FEATURE_HEADERS)
REST = ",0" * 28


def with_split_feature(feature_name, nodes):
    return [{**node, "feature": node.get("feature") and feature_name} for node in nodes]


def read_output_rows(output, file_id):
    (part_file,) = Path(output, "predictions").glob(f"*/file={file_id}/part-*")
    return list(csv.DictReader(part_file.read_text().splitlines()))


def test_mixed_inference_preserves_csv_and_parquet_input_columns(
    spark, tmp_path, output
):
    def batch_path(file_id, name="batch"):
        return tmp_path / "in" / f"file_id={file_id}" / name

    write_text_file(
        batch_path(1, "_a.txt"),
        f"prediction,{HEADER},Note",
        f'old,1{REST},"a, ""b"""',
        f"old,?{REST}",
        "," * 31,
    )
    features = dict.fromkeys(FEATURE_HEADERS, [0, 0]) | {
        "V1": pa.array([-0.5, NAN], pa.float32())
    }
    write_parquet_file(
        batch_path(2),
        {"Class": pa.array([1, 0], pa.int8()), **features, "Note": [1.5, None]},
    )
    write_text_file(batch_path(3), HEADER.lower(), f"1{REST}")
    write_text_file(batch_path(4), HEADER)
    write_text_file(batch_path(5, "model_name=other/batch"), HEADER, f"1{REST}")
    batch_path(6).parent.mkdir()
    batch_path(6).write_bytes(batch_path(2).read_bytes()[:99])
    forests_path = append_parquet_file(
        tmp_path / "forests", FORESTS, make_stump("cards", "local", 2, 9)
    )

    column_stats_df = run_mixed_inference(
        spark, str(tmp_path / "in"), forests_path, output, model_name="cards"
    )
    assert collect_sorted(
        column_stats_df.filter(
            ~column_stats_df.column_name.isin(*FEATURE_HEADERS[1:])
        ).drop("text_length")
    ) == [
        (1, "Note", 31, "string", 1, None),
        (1, "V1", 2, "string", 2, None),
        (1, "fraud_probability", 32, "double", 1, 0.9),
        (1, "prediction", 1, "bigint", 1, 1.0),
        (2, "Class", 1, "bigint", 2, 1.0),
        (2, "Note", 31, "double", 1, 1.5),
        (2, "V1", 2, "double", 1, 0.5),
        (2, "fraud_probability", 33, "double", 1, 0.2),
        (2, "prediction", 32, "bigint", 1, 0.0),
    ]
    assert [
        (row["prediction"], row["Note"]) for row in read_output_rows(output, 1)
    ] == [("1", 'a, "b"'), ("", "")]
    assert [
        summary["status"] for summary in read_json_documents(output, "summaries")
    ] == ["scored", "scored", "missing_columns", "no_records", "no_model", "unreadable"]
    assert sorted(
        (line["file_id"], line["reason"])
        for line in read_json_documents(output, "quarantine")
    ) == [
        *[(1, "broken_line"), (1, "unusable_features"), (2, "unusable_features")],
        *[(3, "missing_columns"), (5, "no_model")],
    ]

    write_text_file(tmp_path / "again" / "file_id=2" / "batch", "V1", "1")
    assert run_mixed_inference(
        spark, str(tmp_path / "again"), forests_path, output, model_name="cards"
    ).isEmpty()
    assert (len(read_output_rows(output, 1)), read_output_rows(output, 2)) == (2, [])


@pytest.mark.usefixtures("either_plan")
def test_evaluation_requires_only_the_features_each_forest_uses(
    spark, tmp_path, output
):
    leaf = {
        "model_name": "cards",
        "model_version": "3",
        "tree_no": 0,
        "node_no": 0,
        "n_samples": 4,
        "n_fraud": 1,
    }
    nodes = [
        *with_split_feature("Risk", make_stump("cards", "1")),
        *with_split_feature("age", make_stump("cards", "2")),
        leaf,
    ]
    forests_path = append_parquet_file(
        tmp_path / "forests", FORESTS, nodes + make_stump("untested", "1")
    )
    records = ["1,-1,?,1", "-1,1,,0.0", "?,1,1,0", "1,1,1,2", ",,,,"]
    write_text_file(tmp_path / "in" / "a.csv", "RISK,risk,age,Class", *records)
    write_parquet_file(tmp_path / "in" / "b.parquet", {"Class": [1], "risk": [2.5]})
    write_text_file(tmp_path / "in" / "c.csv", "risk,age,class", "1,1,1")

    result_df = run_own_features_evaluation(
        spark,
        forests_path,
        str(tmp_path / "in"),
        output,
        ONE_FEATURE_POLICY,
        "Class",
        "cards",
    )
    assert collect_sorted(result_df.drop("precision", "recall", "f1_score")) == [
        ("cards", "1", 1, 2, 3, 1.0, 1.0, "passed"),
        ("cards", "2", 1, 1, 1, 0.0, None, "failed"),
        ("cards", "3", 0, 2, 4, 0.5, 0.5, "failed"),
        ("untested", "1", 1, 0, 0, None, None, "no_test_data"),
    ]
    unused_files = {
        (e["file_name"], e["problem"], *e["absent"])
        for e in read_json_documents(output, "unused_files")
    }
    assert unused_files == {
        ("b.parquet", "missing_features", "age"),
        ("c.csv", "no_label"),
    }
    quarantine_df = spark.read.parquet(f"{output}/quarantine").filter(
        "coalesce(model_version, '1') = '1'"
    )
    assert collect_sorted(quarantine_df, "line_no", "reason") == [
        (4, "unusable_features"),
        (5, "invalid_label"),
        (6, "broken_line"),
    ]
    (report,) = (
        entry
        for entry in read_json_documents(output, "reports")
        if entry["status"] == "passed"
    )
    assert (
        report["feature_importance"] == {"Risk": 1.0}
        and report["metric_checks"][0]["delta"] == 0.4
    )
    assert [
        entry["reason"] for entry in read_json_documents(output, "not_evaluated")
    ] == ["no_suitable_file"]


def test_custom_column_model_is_gated_served_and_monitored_for_drift(
    spark, tmp_path, output
):
    training_path = write_csv_file(
        tmp_path / "training.csv", CUSTOM_COLUMNS, make_separable_txns(200)
    )
    training_result = run_own_columns_training(
        spark, training_path, output, policy=ONE_FEATURE_POLICY, model=SMALL_FOREST
    ).first()
    models_path = f"{output}/models"
    test_set_path = f"{output}/test"
    gate_result = run_own_features_evaluation(
        spark,
        models_path,
        test_set_path,
        f"{output}/gate",
        ONE_FEATURE_POLICY,
        "Outcome",
    ).first()
    assert (gate_result.status, gate_result.test_rows, gate_result.f1_score) == (
        "passed",
        40,
        training_result.f1_score,
    )

    shifted_rows = [{**row, "v2": row["v2"] + 100} for row in make_separable_txns(200)]
    write_csv_file(
        tmp_path / "new" / f"model_name={gate_result.model_name}" / "a.csv",
        {**CUSTOM_COLUMNS, "shop": "txn_id"},
        shifted_rows,
    )
    run_mixed_inference(spark, str(tmp_path / "new"), models_path, f"{output}/scores")
    drift_df = run_own_columns_drift(
        spark,
        f"{output}/scores/predictions",
        f"{output}/watch",
        test_set_path,
        "Outcome",
    )
    assert collect_sorted(drift_df, "column_name", "n_base", "n_cur", "drifted") == [
        ("Basket size", 40, 200, False),
        ("noise", 40, 200, True),
        ("risk.score", 40, 200, False),
    ]


def test_drift_reports_skipped_columns_and_models(spark, tmp_path, output):
    lines_by_file = {
        1: ["a,b,note,old", "1,1e999,x,1", "1,2,x", ",,,,"],
        2: ["note,a,A", "y,1,5"],
        3: ["b,a", "?,1"],
    }
    for file_id, lines in lines_by_file.items():
        write_text_file(tmp_path / "in" / f"file_id={file_id}" / "f.csv", *lines)
    write_text_file(tmp_path / "in" / "model_name=young" / "f.csv", "a", "1")
    drift_df = run_own_columns_drift(
        spark, str(tmp_path / "in"), output, model_name="cards"
    )
    assert collect_sorted(drift_df) == [("cards", "a", 2, 2, "z", 0.0, False, False)]
    skipped_columns = (
        entry
        for entry in read_json_documents(output, "left_out")
        if entry["model_name"] == "cards"
    )
    assert {entry["column_name"]: entry["reason"] for entry in skipped_columns} == {
        "b": "no_numbers",
        "note": "no_numbers",
        "old": "one_sided",
        "A": "one_sided",
    }
    summaries = {
        entry["model_name"]: entry for entry in read_json_documents(output, "summaries")
    }
    assert (
        summaries["cards"]["baseline_rows"],
        summaries["cards"]["columns_analyzed"],
    ) == (2, ["a"])
    assert summaries["young"]["skipped"] == "no_baseline"
    assert spark.read.parquet(f"{output}/quarantine").count() == 1


def test_typed_tables_are_monitored_and_evaluated_on_extra_features(
    spark, tmp_path, output
):
    base_columns = {
        "model_name": ["cards"] * 40,
        "is_fraud": [0, 1] * 20,
        "memo": ["text"] * 40,
        "v1": [0.0] * 40,
    }
    risk_scores = [(-1) ** (i + 1) * (i + 1) / 50 for i in range(40)]
    baseline_path = write_parquet_file(
        tmp_path / "holdout.parquet", {**base_columns, "risk.score": risk_scores}
    )
    lines = (f"cards,0,0,text,{100 + i},{i}" for i in range(40))
    scored_path = write_text_file(
        tmp_path / "scored.csv",
        "model_name,prediction,v1,memo,Risk.Score,txn_id",
        *lines,
    )
    assert collect_sorted(
        run_monitoring(spark, scored_path, output, baseline_path), "drifted_features"
    ) == [(1,)]
    drift_by_feature = {
        entry["feature"]: entry["drifted"]
        for entry in read_json_documents(output, "drift")
    }
    assert drift_by_feature == {
        **dict.fromkeys(FEATURES),
        "v1": False,
        "risk.score": True,
    }

    forests_path = append_parquet_file(
        tmp_path / "forests",
        FORESTS,
        with_split_feature("risk.score", make_stump("cards", "1")),
    )
    evaluation_df = run_evaluate(
        spark, forests_path, baseline_path, output, ONE_FEATURE_POLICY, ("risk.score",)
    )
    assert collect_sorted(evaluation_df, "test_rows", "accuracy", "status") == [
        (40, 1.0, "passed")
    ]


def test_prepared_refit_is_identical_on_csv_fallback_and_records_history_once(
    spark, tmp_path, output
):
    noisy_rows = [
        {**row, "is_fraud": row["is_fraud"] ^ (row["txn_id"] % 7 == 0)}
        for row in make_separable_txns(60)
    ]
    noisy_rows[0]["v1"] = "?"
    write_csv_file(
        tmp_path / "in" / "file_id=1" / "a.csv",
        {"ID": "txn_id", "Note": "model_name", **CUSTOM_COLUMNS},
        noisy_rows,
    )
    invalid_files = {
        2: ["x,y", *(f"{n},{n % 3}" for n in range(15))],
        3: ["x,y", "1,0", "1,?", "1,1,1"],
    }
    invalid_files[4] = ["Note,Class", *(f"text,{n % 2}" for n in range(10))]
    for file_id, lines in invalid_files.items():
        write_text_file(tmp_path / "in" / f"file_id={file_id}" / "a.csv", *lines)
    prepared_path = str(tmp_path / "prepared")
    run_upload_split(spark, str(tmp_path / "in"), prepared_path, model_name="cards")
    assert collect_sorted(
        spark.read.parquet(f"{prepared_path}/quarantine"), "reason"
    ) == [("broken_line",), ("invalid_label",)]

    first_run_rows = collect_sorted(
        run_prepared_refit(spark, prepared_path, output, SMALL_FOREST)
    )
    assert [row[:7] for row in first_run_rows] == [
        (1, "Outcome", "success", 48, 12, 3, 59),
        (2, "y", "training_failed", 12, 3, 1, 15),
        (3, "y", "preparation_failed", None, None, None, None),
        (4, "Class", "training_failed", 8, 2, 0, 10),
    ]
    nodes = collect_sorted(read_table(spark, f"{output}/models", FORESTS))
    assert (
        nodes[0][:2] == ("cards", "file-1")
        and ["risk.score", "Basket size", "noise"] in nodes[0]
    )

    for part_file in Path(prepared_path, "sets", "split=test").glob("part-*"):
        part_file.write_text("made up for the test: a damaged file")
    assert (
        collect_sorted(run_prepared_refit(spark, prepared_path, output, SMALL_FOREST))
        == first_run_rows
    )
    assert collect_sorted(read_table(spark, f"{output}/models", FORESTS)) == nodes
    history_df = read_table(spark, f"{output}/history", HISTORY)
    assert collect_sorted(history_df, "model_name", "model_version", "environment") == [
        ("cards", "retrained", "staging")
    ]
