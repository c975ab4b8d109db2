"""Manual approval workflow: requests, decisions, and the resulting registry updates.

Decisions can be late, duplicated, or missing. They are always applied in order of ``decided_at``
and then ``decision_id``, so the current state is computed by aggregating to the latest decision.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    map_concat,
    struct,
    when,
)

from modelwatch.columns import MODEL
from modelwatch.functions.maps import map_of, merge_maps, struct_of
from modelwatch.functions.periods import hours, timestamp_ntz_literal
from modelwatch.functions.values import as_number
from modelwatch.operators.registry import ARCHIVED, CHAMPION
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.ordered import numbered
from modelwatch.settings import GatePolicy

VERDICTS = ("approved", "rejected")


def submitted_requests(requests: DataFrame) -> DataFrame:
    """Return submitted requests, excluding drafts."""
    return requests.filter(col("status") == "pending").drop("status")


def verdict() -> Column:
    """Return the lowercased decision, or null if it is not in ``VERDICTS``. Whitespace is not trimmed."""
    normalized = lower("decision")
    return when(normalized.isin(*VERDICTS), normalized)


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Deduplicate decisions by ``decision_id`` and add the ``verdict`` column."""
    return decisions.dropDuplicates(["decision_id"]).withColumn("verdict", verdict())


def valid_decisions(decisions: DataFrame) -> DataFrame:
    return distinct_decisions(decisions.filter(verdict().isNotNull()))


def decision_aggregates() -> list[Column]:
    """Return aggregates over a request's valid decisions. Non-decision rows are ignored."""
    is_decision = col("decision_id").isNotNull()

    def latest_where(condition: Column, *fields: str) -> Column:
        return F.max(when(condition, struct("decided_at", "decision_id", *fields)))

    return [
        latest_where(is_decision, "verdict", "approver_email").alias("last_decision"),
        latest_where(is_decision & (col("comment_text") != ""), "comment_text").alias(
            "last_comment"
        ),
        F.min("decided_at").alias("first_decided_at"),
        count("decision_id").alias("decision_count"),
    ]


def record_columns(
    timeout_hours: int = GatePolicy.approval_timeout_hours,
) -> dict[str, Column]:
    """Derive a request's state columns from its ``created_at`` and ``decision_aggregates``."""
    within_timeout = col("first_decided_at") <= col("created_at") + hours(timeout_hours)
    return {
        "status": coalesce("last_decision.verdict", lit("pending")),
        "approved_by": col("last_decision.approver_email"),
        "approval_comments": col("last_comment.comment_text"),
        "updated_at": coalesce("last_decision.decided_at", "created_at"),
        "decision_count": coalesce("decision_count", lit(0)),
        "answered_in_time": coalesce(within_timeout, lit(False)),
    }


def approval_records(
    requests: DataFrame,
    decisions: DataFrame,
    timeout_hours: int = GatePolicy.approval_timeout_hours,
) -> DataFrame:
    """Return one record per request, with its latest decision and latest non-empty comment."""
    decision_summary = (
        valid_decisions(decisions).groupBy("approval_id").agg(*decision_aggregates())
    )
    state_columns = [
        value.alias(name) for name, value in record_columns(timeout_hours).items()
    ]
    return (
        submitted_requests(requests)
        .join(decision_summary, "approval_id", "left")
        .select(
            "approval_id",
            MODEL,
            "challenger_version",
            "champion_version",
            "created_at",
            *state_columns,
        )
    )


def invalid_decisions(decisions: DataFrame, known_requests: DataFrame) -> DataFrame:
    """Return decisions with an unknown request or an invalid verdict, along with the ``reason``."""
    known_ids = known_requests.select("approval_id", lit(True).alias("_known"))
    reason = when(col("_known").isNull(), "unknown_request").when(
        col("verdict").isNull(), "invalid_decision"
    )
    joined = lookup_join(
        distinct_decisions(decisions), known_ids, ["approval_id"], "left"
    )
    return joined.filter(reason.isNotNull()).select(
        *decisions.columns, reason.alias("reason")
    )


def approval_audit(
    records: DataFrame,
    as_of: datetime,
    timeout_hours: int = GatePolicy.approval_timeout_hours,
) -> DataFrame:
    """Rank each model's requests (newest has ``place`` 1) and flag those pending past the timeout."""
    age = col("age")
    requests = records.select(
        "approval_id", MODEL, "challenger_version", "created_at", "status"
    )
    requests = requests.withColumn(
        "age", timestamp_ntz_literal(as_of) - col("created_at")
    )
    is_overdue = (col("status") == "pending") & (age > hours(timeout_hours))
    return numbered(requests, [MODEL], ["age", "approval_id"], "place").select(
        "approval_id",
        MODEL,
        "place",
        "challenger_version",
        "created_at",
        "status",
        is_overdue.alias("overdue"),
    )


def decision_outcomes(
    decisions: DataFrame, requests: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each distinct decision with its ``outcome`` and the versions it promotes and archives.

    The outcome is 'unknown_request', 'invalid_decision' or 'unknown_version' if the decision
    cannot be applied. Otherwise it is the decision's verdict.
    """
    registered_versions = registry.select(MODEL, "version_no", lit(True).alias("known"))
    submitted = submitted_requests(requests).select(
        "approval_id", MODEL, "challenger_version", "champion_version"
    )
    resolved_requests = _with_both_versions(submitted, registered_versions, "known")
    has_unknown_version = col("challenger_known").isNull() | (
        (col("verdict") == "approved") & col("champion_known").isNull()
    )
    outcome = (
        when(col(MODEL).isNull(), "unknown_request")
        .when(col("verdict").isNull(), "invalid_decision")
        .when(has_unknown_version, "unknown_version")
        .otherwise(col("verdict"))
    )
    is_approved, is_rejected = (col("outcome") == value for value in VERDICTS)
    challenger = col("challenger_version")
    champion = col("champion_version")
    return (
        lookup_join(
            distinct_decisions(decisions), resolved_requests, ["approval_id"], "left"
        )
        .withColumn("outcome", outcome)
        .select(
            *decisions.columns,
            MODEL,
            "outcome",
            when(is_approved, challenger).alias("promoted_version"),
            when(is_approved, champion)
            .when(is_rejected, challenger)
            .alias("archived_version"),
        )
    )


def is_effective() -> Column:
    return col("outcome").isin(*VERDICTS)


def with_final_flag(outcomes: DataFrame) -> DataFrame:
    """Add ``is_final``, which is true for each request's latest effective decision."""
    latest_id = F.max(struct("decided_at", "decision_id"))["decision_id"]
    final_ids = (
        outcomes.filter(is_effective())
        .groupBy("approval_id")
        .agg(latest_id.alias("decision_id"))
    )
    flags = final_ids.select("decision_id", lit(True).alias("is_final"))
    return outcomes.join(flags, "decision_id", "left").fillna({"is_final": False})


def transitions(outcomes: DataFrame) -> DataFrame:
    """Return one row per decision and affected ``version_no``, with ``promoted`` false for archiving.

    Using ``promoted`` as the last sort key orders an approval's archiving before its promotion.
    """
    stage_changes = array(
        struct_of({"version_no": col("archived_version"), "promoted": False}),
        struct_of({"version_no": col("promoted_version"), "promoted": True}),
    )
    exploded = outcomes.select(
        MODEL, "approval_id", "decided_at", "decision_id", inline(stage_changes)
    )
    return exploded.filter(col("version_no").isNotNull())


def registry_changes(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the registry rows changed by the decisions, with updated tags and ``last_decision_id``.

    Versions that already reflect their latest decision are excluded, so applying the same
    decisions is idempotent.
    """
    event = struct("decided_at", "decision_id", "promoted", "approval_id")
    latest_transitions = (
        transitions(outcomes)
        .groupBy(MODEL, "version_no")
        .agg(
            F.max(event).alias("last"),
            F.max(when(col("promoted"), event))["approval_id"].alias("approved_in"),
        )
    )
    tags = col("tags")
    approval_id = col("approved_in")
    last_decision_id = col("last.decision_id")
    already_applied = col("last_decision_id").eqNullSafe(last_decision_id) & (
        approval_id.isNull() | approval_id.eqNullSafe(tags["approval_id"])
    )
    stage_tags = when(col("last.promoted"), map_of(CHAMPION)).otherwise(
        map_of(ARCHIVED)
    )
    new_tags = merge_maps(
        tags, map_concat(stage_tags, map_of({"approval_id": approval_id}))
    )
    return (
        registry.join(latest_transitions, [MODEL, "version_no"])
        .filter(~already_applied)
        .withColumns({"tags": new_tags, "last_decision_id": last_decision_id})
        .select(*registry.columns)
    )


def audit_trail(
    registry: DataFrame, requests: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return each model's registrations, requests and decisions, numbered chronologically in ``seq``.

    ``f1_delta`` is the challenger's registered F1 score minus that of the champion named in the request.
    """
    f1_scores = registry.select(
        MODEL, "version_no", as_number(col("tags")["f1_score"]).alias("f1")
    )
    submitted = _with_both_versions(
        submitted_requests(requests), f1_scores, "f1"
    ).withColumns(
        {
            "version_no": col("challenger_version"),
            "f1_delta": col("challenger_f1") - col("champion_f1"),
        }
    )
    request_columns = [MODEL, "version_no", "approval_id", "f1_delta"]
    decided = lookup_join(
        valid_decisions(decisions), submitted.select(*request_columns), ["approval_id"]
    )

    registration_events = registry.select(
        MODEL,
        "version_no",
        *_audit_event_columns("registered_at", lit("registered"), kind=0),
        col("version_no").alias("serial"),
    )
    request_events = submitted.select(
        *request_columns,
        *_audit_event_columns("created_at", lit("requested"), kind=1),
        col("requester_email").alias("actor"),
    )
    decision_events = decided.select(
        *request_columns,
        *_audit_event_columns("decided_at", col("verdict"), kind=2),
        col("approver_email").alias("actor"),
        col("decision_id").alias("serial"),
    )
    events = decision_events.unionByName(
        request_events, allowMissingColumns=True
    ).unionByName(registration_events, allowMissingColumns=True)
    return numbered(
        events, [MODEL], ["event_at", "kind", "serial", "approval_id"], "seq"
    ).select(
        MODEL,
        "seq",
        "event_at",
        "action",
        "version_no",
        "approval_id",
        "actor",
        "f1_delta",
    )


def _audit_event_columns(
    timestamp_column: str, action: Column, kind: int
) -> list[Column]:
    """Return the columns shared by all audit events. On timestamp ties, a lower ``kind`` sorts first."""
    return [
        col(timestamp_column).alias("event_at"),
        action.alias("action"),
        lit(kind).alias("kind"),
    ]


def _with_both_versions(
    requests: DataFrame, versions: DataFrame, column: str
) -> DataFrame:
    """Left-join a column of ``versions`` as ``challenger_<column>`` and ``champion_<column>``."""
    lookup = LookupTable(versions)
    for role in ("challenger", "champion"):
        keyed = requests.withColumn("version_no", col(f"{role}_version"))
        joined = lookup.attach(keyed, [MODEL, "version_no"], "left")
        requests = joined.withColumnRenamed(column, f"{role}_{column}").drop(
            "version_no"
        )
    return requests
