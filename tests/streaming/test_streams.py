"""Tests for streams across multiple micro-batches, with restarts, late data and mid-batch failures."""

from pathlib import Path

import pytest

from modelwatch.jobs.inference import run_inference
from modelwatch.operators.uploads import FEATURE_HEADERS
from modelwatch.settings import ModelSettings
from modelwatch.sources.schemas import (
    BATCHES,
    DECISIONS,
    FORESTS,
    HISTORY,
    HOLDOUT,
    REGISTRY,
    REQUESTS,
    SCORED,
)
from modelwatch.sources.tables import read_table
from modelwatch.streaming.approvals import run_approvals_stream
from modelwatch.streaming.degradation import run_degradation_stream
from modelwatch.streaming.monitoring import (
    run_drift_stream,
    run_metrics_stream,
    run_statistics_stream,
)
from modelwatch.streaming.retraining import run_retraining_stream
from modelwatch.streaming.scoring import (
    run_champion_swap_stream,
    run_scoring_stream,
    scored_log,
)
from modelwatch.streaming.uploads import run_upload_stream
from tests import building
from tests.building import (
    NAN,
    at,
    decision,
    append_parquet_file,
    make_separable_txns,
    metrics,
    make_metric_record,
    make_stump,
    make_txn,
)
from tests.comparing import collect_sorted
from tests.conftest import stopping_before


def delete_last_commit(output, stream_name):
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(output, "checkpoints", stream_name, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.fixture
def models(spark, tmp_path):
    versions = [
        building.make_model_version("cards", 1, **metrics(1.0)),
        *(
            building.make_model_version("cards", version_no, "challenger", "staging")
            for version_no in (2, 3)
        ),
    ]
    nodes = [
        *make_stump("cards", "1"),
        *make_stump("cards", "2"),
        *make_stump("cards", "local"),
    ]
    return append_parquet_file(
        tmp_path / "registry", REGISTRY, versions
    ), append_parquet_file(tmp_path / "forests", FORESTS, nodes)


def test_rows_are_scored_exactly_once_across_restarts(spark, tmp_path, models, output):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    assert run_scoring_stream(spark, str(landing_dir), *models, output).count() == 0
    append_parquet_file(landing_dir, BATCHES, [make_txn(txn_id=1, v1=1.0)] * 2)
    run_scoring_stream(spark, str(landing_dir), *models, output)
    delete_last_commit(output, "scoring")
    append_parquet_file(landing_dir, BATCHES, [make_txn(txn_id=2, v1=NAN)])
    append_parquet_file(landing_dir, BATCHES, [make_txn(txn_id=1, v1=-1.0)])
    scored_df = run_scoring_stream(
        spark, str(landing_dir), *models, output, max_files=1
    )
    assert collect_sorted(scored_df, "txn_id", "prediction") == [
        (1, 0),
        (1, 1),
        (1, 1),
        (2, None),
    ]


def test_champion_swap_takes_effect_at_decision_time(spark, tmp_path, models, output):
    requests = [
        building.make_approval_request("second", 2, 1),
        building.make_approval_request("third", 3, 2),
    ]
    requests_path = append_parquet_file(tmp_path / "requests", REQUESTS, requests)

    def ingest(hours, decisions):
        batches_path = append_parquet_file(
            tmp_path / "in",
            BATCHES,
            [make_txn(txn_id=h, received_at=at(h)) for h in hours],
        )
        decisions_path = append_parquet_file(
            tmp_path / "decisions", DECISIONS, decisions
        )
        scored_df = run_champion_swap_stream(
            spark, batches_path, *models, requests_path, decisions_path, output
        )
        return collect_sorted(scored_df, "txn_id", "model_version")

    approvals = [
        decision(1, "second", "approved", 5),
        decision(2, "second", "approved", 6),
    ]
    first_result = ingest([4, 5, 7], approvals)
    assert first_result == [(4, "1"), (5, "2"), (7, "2")]
    assert ingest([8, 10], [decision(3, "third", "approved", 9)]) == [
        *first_result,
        (8, "2"),
        (10, "local"),
    ]


def test_late_rows_update_their_window_exactly_once(spark, tmp_path, output):
    flagged_txn = make_txn(
        prediction=1, fraud_probability=0.9, is_fraud=1, txn_ts=at(5.99)
    )
    initial_txns = [
        flagged_txn,
        make_txn(txn_ts=at(days=30), v1=NAN),
        make_txn(txn_ts=None, prediction=0, is_fraud=0),
    ]
    scored_path = append_parquet_file(tmp_path / "scored", SCORED, initial_txns)
    for run_stream, stream_name in (
        (run_statistics_stream, "windows"),
        (run_metrics_stream, "metrics"),
    ):
        run_stream(spark, scored_path, output)
        delete_last_commit(output, stream_name)

    late_txn = make_txn(
        prediction=0,
        fraud_probability=0.1,
        is_fraud=1,
        txn_ts=at(0),
        scored_at=at(days=40),
    )
    append_parquet_file(tmp_path / "scored", SCORED, [late_txn])
    with stopping_before("windows"):
        run_statistics_stream(spark, scored_path, output)
    assert collect_sorted(run_statistics_stream(spark, scored_path, output)) == [
        ("cards", at(0), 2, 1, 50.0, 0.5, 0),
        ("cards", at(days=30), 1, 0, None, None, 1),
    ]
    metrics_df = run_metrics_stream(spark, scored_path, output)
    assert collect_sorted(metrics_df, "tp", "fn", "tn", "passed", "last_scored_at") == [
        (1, 1, 1, False, at(days=40))
    ]


def test_windows_are_stored_in_table_not_state_store(spark, tmp_path, output):
    append_parquet_file(
        tmp_path / "scored",
        SCORED,
        [make_txn(prediction=1, txn_ts=at(days=day)) for day in range(400)],
    )
    scored_path = append_parquet_file(
        tmp_path / "scored", SCORED, [make_txn(prediction=0, txn_ts=at(1))]
    )
    windows_df = run_statistics_stream(spark, scored_path, output, max_files=1)
    assert collect_sorted(windows_df, "row_count", "fraud_percentage") == [
        *[(1, 100.0)] * 399,
        (2, 50.0),
    ]
    assert not Path(output, "checkpoints", "windows", "state").exists()
    assert spark.read.parquet(f"{output}/windows/revision=1").count() == 1


def test_late_rows_can_cause_feature_drift_in_existing_window(spark, tmp_path, output):
    baseline_txns = make_separable_txns(40)
    baseline_path = append_parquet_file(tmp_path / "baseline", HOLDOUT, baseline_txns)
    scored_path = append_parquet_file(
        tmp_path / "scored",
        SCORED,
        [*baseline_txns, *({**row, "txn_ts": at(6)} for row in baseline_txns)],
    )
    no_drift_rows = [("cards", at(hour), 29, 0, False) for hour in (0, 6)]
    assert (
        collect_sorted(run_drift_stream(spark, scored_path, baseline_path, output))
        == no_drift_rows
    )

    append_parquet_file(
        tmp_path / "scored", SCORED, [{**row, "v7": 50.0} for row in baseline_txns]
    )
    append_parquet_file(tmp_path / "scored", SCORED, [make_txn(txn_ts=None)])
    with stopping_before("drift"):
        run_drift_stream(spark, scored_path, baseline_path, output, max_files=1)
    updated_df = run_drift_stream(
        spark, scored_path, baseline_path, output, max_files=1
    )
    assert collect_sorted(updated_df) == [
        ("cards", at(0), 29, 1, False),
        no_drift_rows[1],
    ]


def test_recent_records_persist_across_restarts(spark, tmp_path, output):
    f1_scores = [0.8, 0.8, 0.8, 0.7, 0.8, 0.4]
    records = [
        make_metric_record(record_id, "cards", {"f1_score": score})
        for record_id, score in enumerate(f1_scores)
    ]
    newer_record = make_metric_record(9, "other", {})
    late_record = make_metric_record(8, "other", {})
    for batch in (
        records[:2],
        [newer_record],
        records[2:4],
        [*records[4:], late_record],
    ):
        history_path = append_parquet_file(tmp_path / "history", HISTORY, batch)
        run_degradation_stream(spark, history_path, output)
        delete_last_commit(output, "degradation")
    triggers_df = run_degradation_stream(spark, history_path, output)
    assert collect_sorted(triggers_df, "record_id", "reason") == [
        (3, "primary_metric"),
        (5, "primary_metric"),
    ]


@pytest.mark.parametrize("max_files", [None, 1])
def test_late_records_produce_same_triggers_as_full_history(
    spark, tmp_path, output, max_files
):
    f1_scores = [0.9, 0.9, 0.9, 0.6, 0.6, 0.6, 0.6, 0.5]
    records = [
        make_metric_record(record_id, "cards", {"f1_score": score})
        for record_id, score in enumerate(f1_scores, start=1)
    ]
    for batch in (records[:3], records[6:7]):
        history_path = append_parquet_file(tmp_path / "history", HISTORY, batch)
    assert collect_sorted(
        run_degradation_stream(spark, history_path, output), "record_id"
    ) == [(7,)]

    for batch in (records[3:6], records[7:]):
        append_parquet_file(tmp_path / "history", HISTORY, batch)
    triggers_df = run_degradation_stream(
        spark, history_path, output, max_files=max_files
    )
    assert collect_sorted(triggers_df, "record_id") == [(4,), (5,), (6,), (8,)]


def test_multipart_and_hidden_uploads_are_counted_once_across_restart(
    spark, tmp_path, output
):
    def ingest(*file_names):
        for file_name in file_names:
            building.write_text_file(
                tmp_path / "landing" / file_name,
                ",".join(FEATURE_HEADERS),
                "0," * 28 + "1",
            )
        return collect_sorted(
            run_upload_stream(
                spark, str(tmp_path / "landing"), output, "cards", max_files=1
            )
        )

    assert ingest("_SUCCESS") == []
    assert ingest("file_id=5/1.csv", "_b.csv") == [("cards", 2, 0, 2, 0, 0, 2.0)]
    delete_last_commit(output, "uploads")
    assert ingest("file_id=5/[2].csv") == [("cards", 2, 0, 3, 0, 0, 3.0)]
    assert collect_sorted(spark.read.parquet(f"{output}/clean"), "delivery") == [
        (0,),
        (1,),
        (2,),
    ]


def test_early_decisions_are_buffered_and_deduplicated(spark, tmp_path, output):
    def ingest(requests, decisions):
        requests_path = append_parquet_file(tmp_path / "requests", REQUESTS, requests)
        decisions_path = append_parquet_file(
            tmp_path / "decisions", DECISIONS, decisions
        )
        approvals_df = run_approvals_stream(
            spark, requests_path, decisions_path, output
        )
        quarantined = collect_sorted(
            spark.read.parquet(f"{output}/set_aside"), "decision_id", "reason"
        )
        return (
            collect_sorted(
                approvals_df,
                "approval_id",
                "status",
                "decision_count",
                "answered_in_time",
            ),
            quarantined,
        )

    early_decision = decision(1, "a", "rejected", 30)
    assert ingest(
        [building.make_approval_request("b")],
        [early_decision, decision(2, "b", "maybe", 1)],
    ) == (
        [("b", "pending", 0, False)],
        [(1, "unknown_request"), (2, "invalid_decision")],
    )
    assert ingest(
        [building.make_approval_request("a")],
        [early_decision, decision(3, "a", "approved", 24)],
    ) == (
        [("a", "rejected", 2, True), ("b", "pending", 0, False)],
        [(2, "invalid_decision")],
    )


def test_uploads_are_ingested_exactly_once_and_can_be_scored(
    spark, tmp_path, models, output
):
    header = ",".join(reversed(FEATURE_HEADERS))
    zeros = ",0" * 28
    landing_dir = tmp_path / "landing"
    # The invalid value and the line with an extra field are synthetic test data.
    building.write_text_file(
        landing_dir / "a.csv", header, f"2.5{zeros}", f"?{zeros}", f"1{zeros},extra", ""
    )
    run_upload_stream(spark, str(landing_dir), output, "cards")
    delete_last_commit(output, "uploads")
    building.write_text_file(landing_dir / "again" / "a.csv", header, f"4{zeros}")
    building.write_text_file(landing_dir / "narrow.csv", "V1", "1", "1,2")

    totals_df = run_upload_stream(spark, str(landing_dir), output, "cards")
    assert collect_sorted(totals_df) == [("cards", 2, 1, 2, 1, 1, 6.5)]
    assert spark.read.parquet(f"{output}/quarantine").count() == 5
    summaries_df = run_inference(
        spark, f"{output}/clean", *models, str(tmp_path / "scores")
    )
    assert collect_sorted(summaries_df, "scored_rows") == [(1,), (1,)]


def test_retraining_replaces_champion_that_misses_new_fraud_pattern(
    spark, tmp_path, models, output
):
    incoming_txns = [
        row
        for day in (0, 3)
        for row in make_separable_txns(160, "v2", seed=day, received_at=at(days=day))
    ]
    arguments = (
        spark,
        append_parquet_file(tmp_path / "batches", BATCHES, incoming_txns),
        append_parquet_file(
            tmp_path / "recent", SCORED, make_separable_txns(40, "v2", seed=9)
        ),
        append_parquet_file(
            tmp_path / "baseline", HOLDOUT, make_separable_txns(80, seed=8)
        ),
        *models,
        append_parquet_file(
            tmp_path / "history",
            HISTORY,
            [make_metric_record(n, "cards", metrics(0.9)) for n in range(3)],
        ),
        output,
    )
    small_forest = ModelSettings(trees=12, max_depth=4)
    with stopping_before("journal"):
        run_retraining_stream(*arguments, model=small_forest)
    journal_df = run_retraining_stream(*arguments, model=small_forest)

    assert collect_sorted(
        journal_df, "step", "model_version", "reason", "action", "new_version"
    ) == [
        (0, "1", "primary_metric", "auto_promotion", 4),
        (1, "4", "stable", "none", None),
    ]
    assert journal_df.filter("step = 1 AND live_f1_score > 0.9").count() == 1
    assert journal_df.filter("step = 0 AND drifted_features >= 2").count() == 1
    assert scored_log(spark, output).read().count() == 320
    registry_df = read_table(spark, f"{output}/registry", REGISTRY)
    roles = [role for _, role in collect_sorted(registry_df, "version_no", "tags.role")]
    assert roles == ["archived", "challenger", "challenger", "champion"]
    assert read_table(spark, f"{output}/history", HISTORY).count() == 6
    assert read_table(spark, f"{output}/baseline", HOLDOUT).count() == 40
