"""Tests for jobs that update the model registry: registration, selection and approvals."""

import pytest

from modelwatch.jobs.approvals import (
    run_approval_decisions,
    run_approval_state,
    run_version_comparison,
)
from modelwatch.jobs.registration import run_registration, run_version_assignment
from modelwatch.jobs.selection import run_majority_selection, run_selection
from modelwatch.settings import GatePolicy
from modelwatch.sources.schemas import DECISIONS, REGISTRY, REQUESTS, RUNS
from modelwatch.sources.tables import read_table
from tests.building import (
    NAN,
    at,
    decision,
    append_parquet_file,
    write_text_file,
    metrics,
    make_approval_request,
    run,
    make_model_version,
)
from tests.comparing import read_json_documents, collect_sorted
from tests.conftest import stopping_before

NO_APPROVAL_POLICY = GatePolicy(require_approval=False)


def stages(spark, output, model_name="cards"):
    """Return the version number, role and status of each version of a model in the output registry."""
    versions = read_table(spark, f"{output}/registry", REGISTRY).filter(
        f"model_name = '{model_name}'"
    )
    return collect_sorted(versions, "version_no", "tags.role", "tags.status")


@pytest.fixture
def registry(spark, tmp_path):
    champion = make_model_version("cards", 1, team="risk", **metrics(0.7))
    versions = [champion, make_model_version("cards", 2, "challenger", "staging")]
    return append_parquet_file(tmp_path / "registry", REGISTRY, versions)


@pytest.fixture
def candidates(spark, tmp_path):
    runs = [
        run(1, "cards", metrics(0.9)),
        run(2, "cards", metrics(0.9, NAN, 0.9, 0.9)),
        run(3, "cards", metrics(0.8)),
        run(4, "cards", metrics(0.95), importances=None),
        run(5, "fresh", metrics(0.6)),
        run(6, "fresh", metrics(0.6, 0.6, 0.6, 0.7)),
    ]
    return append_parquet_file(tmp_path / "runs", RUNS, runs)


def test_registration_increments_versions_and_is_idempotent(
    spark, tmp_path, candidates, registry, output
):
    first_result = run_registration(spark, candidates, output, registry)
    first_rows = collect_sorted(first_result, "run_id", "failed_metric", "version_no")
    assert [version_no for *_, version_no in first_rows] == [3, None, 4, 5, 1, 2]
    assert [failed_metric for _, failed_metric, _ in first_rows] == [
        None,
        "precision",
        None,
        None,
        None,
        None,
    ]
    append_parquet_file(tmp_path / "runs", RUNS, [run(0, "cards", metrics(0.6))])
    second_result = run_registration(spark, candidates, output, registry)
    assert collect_sorted(second_result, "run_id", "failed_metric", "version_no") == [
        (0, None, 6),
        *first_rows,
    ]
    assert [version_no for version_no, *_ in stages(spark, output)] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_custom_tags_override_metrics_and_defaults(spark, tmp_path, output):
    custom_tags = {"status": "hold", "recall": "n/a", "role": None}
    candidate = run(
        1, "m", {"recall": 0.5, "a": None, "b": 1e-5}, custom_tags=custom_tags
    )
    runs_path = append_parquet_file(tmp_path / "runs", RUNS, [candidate])
    (tags,) = run_version_assignment(spark, runs_path, output).select("tags").first()
    assert tags.pop("framework") and float(tags.pop("b")) == 1e-5
    assert tags == {
        "role": "challenger",
        "status": "hold",
        "recall": "n/a",
        "a": "null",
    }


def test_winning_challengers_are_promoted_only_after_approval(
    spark, tmp_path, candidates, registry, output
):
    for _ in range(2):
        selections = run_selection(spark, candidates, output, registry)
        assert collect_sorted(
            selections, "run_id", "status", "version_no", "champion_version"
        ) == [
            (1, "pending_approval", 3, 1),
            (2, "gate_failed", None, None),
            (3, "pending_approval", 4, 1),
            (4, "gate_failed", None, None),
            (5, "promoted", 1, None),
            (6, "pending_approval", 2, 1),
        ]
    requests = read_table(spark, f"{output}/approval_requests", REQUESTS)
    assert requests.count() == 3

    approval_id = requests.filter("challenger_version = 3").first().approval_id
    decisions_path = append_parquet_file(
        tmp_path / "decisions", DECISIONS, [decision(1, approval_id, "Approved", 1)]
    )
    run_approval_decisions(spark, decisions_path, f"{output}/approval_requests", output)
    assert stages(spark, output) == [
        (1, "archived", "archived"),
        (2, "challenger", "staging"),
        (3, "champion", "production"),
        (4, "challenger", "staging"),
    ]


def test_automatic_promotion_recovers_from_interruption(
    spark, candidates, registry, output
):
    with stopping_before("registry"):
        run_selection(spark, candidates, output, registry, NO_APPROVAL_POLICY)
    for _ in range(2):
        run_selection(spark, candidates, output, registry, NO_APPROVAL_POLICY)
    roles = [role for _, role, _ in stages(spark, output)]
    assert roles == ["archived", "challenger", "champion", "challenger"]
    assert stages(spark, output, "fresh") == [
        (1, "archived", "archived"),
        (2, "champion", "production"),
    ]
    results = {
        entry["run_id"]: entry
        for entry in read_json_documents(output, "selection_results")
    }
    assert len(results) == 6
    assert (results[3]["action"], results[3]["champion_version"]) == ("no_promotion", 3)
    assert results[3]["comparison"]["recall"]["better"] == "MODEL2"


def test_majority_selection_exports_final_champions(
    spark, tmp_path, candidates, registry, output
):
    selections = run_majority_selection(
        spark, candidates, output, str(tmp_path / "export"), registry
    )
    statuses = [status for _, status in collect_sorted(selections, "run_id", "status")]
    assert statuses == [
        "promoted",
        "aborted",
        "rejected",
        "promoted",
        "promoted",
        "rejected",
    ]
    exported = read_table(spark, str(tmp_path / "export" / "champions"), REGISTRY)
    assert collect_sorted(exported, "model_name", "version_no") == [
        ("cards", 5),
        ("fresh", 1),
    ]


@pytest.fixture
def requests(spark, tmp_path):
    rows = [
        make_approval_request("a"),
        *(
            make_approval_request(approval_id, status="pending_approval")
            for approval_id in ("a", "draft")
        ),
    ]
    return append_parquet_file(
        tmp_path / "requests",
        REQUESTS,
        [*rows, make_approval_request("stale", champion=9)],
    )


def test_applies_valid_decisions_once_and_quarantines_invalid_ones(
    spark, tmp_path, requests, registry, output
):
    decisions = [
        *[decision(1, "a", "APPROVED", 5)] * 2,
        decision(2, "a", " rejected", 6),
        decision(3, "draft", "approved", 7),
        decision(4, "stale", "approved", 8),
    ]
    decisions_path = append_parquet_file(tmp_path / "decisions", DECISIONS, decisions)
    for _ in range(2):
        outcomes = run_approval_decisions(
            spark, decisions_path, requests, output, registry
        )
    assert collect_sorted(outcomes, "decision_id", "outcome", "is_final") == [
        (1, "approved", True),
        (2, "invalid_decision", False),
        (3, "unknown_request", False),
        (4, "unknown_version", False),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{output}/decision_quarantine"), "decision_id"
    ) == [(2,), (3,), (4,)]
    versions = read_table(spark, f"{output}/registry", REGISTRY)
    assert collect_sorted(
        versions, "version_no", "tags.role", "tags.team", "tags.approval_id"
    ) == [
        (1, "archived", "risk", None),
        (2, "champion", None, "a"),
    ]
    for table in ("registry", "approval_records"):
        assert spark.read.parquet(f"{output}/{table}/revision=1").count() == 0


def test_late_arriving_decision_is_applied_in_event_time_order(
    spark, tmp_path, requests, registry, output
):
    for day, decision_row in enumerate(
        [decision(1, "a", "rejected", 9), decision(2, "a", "approved", 3)]
    ):
        decisions_path = append_parquet_file(
            tmp_path / f"day{day}", DECISIONS, [decision_row]
        )
        run_approval_decisions(spark, decisions_path, requests, output, registry)
    assert stages(spark, output) == [
        (1, "archived", "archived"),
        (2, "archived", "archived"),
    ]


def test_empty_comment_does_not_overwrite_previous_comment(
    spark, tmp_path, requests, output
):
    decisions = [
        decision(1, "a", "approved", 2, comment_text="looks fine"),
        decision(2, "a", "Rejected", 2, comment_text="", approver_email=None),
        decision(3, "a", None, 3, comment_text="ignored"),
        decision(4, "nobody", "approved", 3),
    ]
    records = run_approval_state(
        spark,
        append_parquet_file(tmp_path / "decisions", DECISIONS, decisions),
        requests,
        output,
    )
    columns = (
        "approval_id",
        "status",
        "approved_by",
        "approval_comments",
        "updated_at",
        "decision_count",
    )
    assert collect_sorted(records, *columns) == [
        ("a", "rejected", None, "looks fine", at(2), 2),
        ("stale", "pending", None, None, at(), 0),
    ]
    errors = collect_sorted(
        spark.read.parquet(f"{output}/decision_errors"), "decision_id", "reason"
    )
    assert errors == [(3, "invalid_decision"), (4, "unknown_request")]


def test_version_comparison_uses_requested_metrics_and_role_filter(
    spark, tmp_path, output
):
    versions = [
        make_model_version("cards", 1, "archived", lift=2),
        make_model_version("cards", 2, lift="n/a"),
    ]
    registry_path = append_parquet_file(tmp_path / "registry", REGISTRY, versions)
    header = "model_name,challenger_version,champion_version"
    pairs_path = write_text_file(
        tmp_path / "pairs.csv",
        header,
        "cards,1,2",
        "cards,1,1",
        "cards,1,9",
        "cards,2,1",
    )
    comparisons = run_version_comparison(
        spark, pairs_path, registry_path, output, metrics=("lift",), role="archived"
    )
    assert collect_sorted(
        comparisons, "champion_version", "delta", "better", "recommendation"
    ) == [
        (1, 0.0, "TIE", "REJECT"),
        (2, 2.0, "MODEL1", "PROMOTE"),
        (9, None, None, "UNKNOWN_VERSION"),
    ]
    assert [
        entry["champion_version"]
        for entry in read_json_documents(output, "unknown_versions")
    ] == [9]
