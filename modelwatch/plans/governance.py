"""Model governance queries for promotion gates, the model registry and approvals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, size, when

from modelwatch.columns import MODEL
from modelwatch.functions.maps import entries_as_columns
from modelwatch.functions.values import as_number
from modelwatch.jobs.approvals import run_approval_decisions, run_approval_state
from modelwatch.jobs.registration import open_output_registry, run_version_assignment
from modelwatch.operators import approvals, gates, registry, selection
from modelwatch.scaling.scratch import scratch_path
from modelwatch.sources.schemas import DECISIONS, POLICIES, REGISTRY, REQUESTS, RUNS
from modelwatch.sources.tables import load, table_paths

# Common registry filters, mapped to the tags each one requires.
VERSION_FILTERS = {
    "all": {},
    "champions": registry.CHAMPION_ROLE,
    "in_production": {"status": "production"},
    "staged_challengers": registry.CHALLENGER,
    "archived": {"status": "archived"},
}


def threshold_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check each training run's metrics against every policy's minimum thresholds."""
    policies = load(spark, data_dir, POLICIES)
    return gates.threshold_check(load(spark, data_dir, RUNS), policies, strict=strict)


def explainability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each training run tracks enough feature importances and list its top five."""
    check_columns = gates.explainability(col("importances"))
    return (
        load(spark, data_dir, RUNS)
        .withColumns(check_columns)
        .select("run_id", *check_columns)
    )


def promotion_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the metric, explainability and approval gates for each training run and policy."""
    policies = load(spark, data_dir, POLICIES)
    return gates.promotion_gates(load(spark, data_dir, RUNS), policies)


def model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged challenger with its model's champion, metric by metric."""
    return registry.compare_challengers(load(spark, data_dir, REGISTRY))


def promotion_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the plurality and majority rules to each staged challenger and flag disagreements."""
    return registry.vote_on_challengers(load(spark, data_dir, REGISTRY))


def promotion_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each policy's promotion decision for every staged challenger."""
    policies = load(spark, data_dir, POLICIES)
    return selection.preview_promotions(load(spark, data_dir, REGISTRY), policies)


def version_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each training run as its model's next version, with merged tags."""
    runs_path, registry_path = table_paths(data_dir, RUNS, REGISTRY)
    return run_version_assignment(
        spark, runs_path, scratch_path(spark, "versions"), registry_path
    ).select(
        "run_id",
        MODEL,
        "version_no",
        *entries_as_columns("tags", ["role", "status"]),
        size("tags").cast("long").alias("tag_count"),
        as_number(col("tags")["recall"]).alias("recall"),
    )


def version_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered versions matching each of ``VERSION_FILTERS`` in a single scan."""
    filter_matches = [
        when(registry.has_tags(tags), name) for name, tags in VERSION_FILTERS.items()
    ]
    return load(spark, data_dir, REGISTRY).select(
        explode(array_compact(array(*filter_matches))).alias("filter_name"),
        MODEL,
        "version_no",
        *entries_as_columns("tags", ["role", "status"]),
    )


def current_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's champion by role and status, and by role alone.

    The champion count identifies models with no champion or more than one.
    """
    return registry.champion_overview(load(spark, data_dir, REGISTRY))


def apply_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply approval decisions to promote or archive versions, and return the updated registry."""
    decisions_path, requests_path, registry_path = table_paths(
        data_dir, DECISIONS, REQUESTS, REGISTRY
    )
    output_dir = scratch_path(spark, "transitions")
    run_approval_decisions(
        spark, decisions_path, requests_path, output_dir, registry_path
    )
    tag_columns = entries_as_columns("tags", ["role", "status", "approval_id"])
    updated_registry = open_output_registry(spark, registry_path, output_dir).read()
    return updated_registry.select(
        MODEL, "version_no", *tag_columns, "last_decision_id"
    )


def approval_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each approval request with its decisions into a single current-state record."""
    input_paths = table_paths(data_dir, DECISIONS, REQUESTS)
    return run_approval_state(
        spark, *input_paths, scratch_path(spark, "approvals")
    ).select(
        "approval_id",
        MODEL,
        "status",
        "approved_by",
        "approval_comments",
        "updated_at",
        "decision_count",
    )


def approval_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 21)
) -> DataFrame:
    """Rank each model's requests newest first, flagging pending requests overdue at ``as_of``."""
    requests = load(spark, data_dir, REQUESTS)
    decisions = load(spark, data_dir, DECISIONS)
    return approvals.approval_audit(
        approvals.approval_records(requests, decisions), as_of
    )


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered audit log of registrations, requests and decisions for each model."""
    tables = (load(spark, data_dir, table) for table in (REGISTRY, REQUESTS, DECISIONS))
    return approvals.audit_trail(*tables)
