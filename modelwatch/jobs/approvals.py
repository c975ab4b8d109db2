"""Batch jobs for the model approval workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from modelwatch.columns import CORE_METRICS, MODEL
from modelwatch.filesystem import join_path
from modelwatch.jobs.registration import open_output_registry
from modelwatch.operators import approvals
from modelwatch.operators.registry import compare_versions, list_versions
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.schemas import DECISIONS, REGISTRY, REQUESTS
from modelwatch.sources.sinks import write_json, write_parquet
from modelwatch.sources.tables import read_table, open_keyed_table


@frees_scratch
def run_approval_decisions(
    spark: SparkSession,
    decisions: str,
    requests: str,
    output: str,
    registry: str | None = None,
) -> DataFrame:
    """Validate decisions, update approval records, and promote or archive model versions.

    The full decision history is stored in ``decision_log``, so late-arriving decisions are applied
    in the correct order. Also writes ``approval_records``, ``registry`` and ``decision_quarantine``.
    A promotion and the corresponding archival are committed in a single registry revision.
    Returns one row per distinct decision in the log.
    """
    requests_df = read_table(spark, requests, REQUESTS)
    decisions_df = read_table(spark, decisions, DECISIONS).select(*DECISIONS.columns)
    output_registry = open_output_registry(spark, registry, output)
    decision_log = open_keyed_table(
        output, "decision_log", DECISIONS, decisions_df.limit(0)
    )
    new_decisions_df = decisions_df.dropDuplicates(["decision_id"]).join(
        decision_log.read(), "decision_id", "left_anti"
    )
    decision_log.upsert(new_decisions_df)

    versions_df = output_registry.read()
    outcomes_df = materialize(
        approvals.decision_outcomes(decision_log.read(), requests_df, versions_df)
    )
    invalid_df = outcomes_df.filter(~approvals.is_effective())
    quarantine_df = invalid_df.select(
        *DECISIONS.columns, col("outcome").alias("reason")
    )
    write_parquet(quarantine_df, output, "decision_quarantine")

    effective_df = outcomes_df.filter(approvals.is_effective()).select(
        *DECISIONS.columns
    )
    records_df = approvals.approval_records(requests_df, effective_df)
    records_table = KeyedTable(
        join_path(output, "approval_records"), ["approval_id"], records_df.limit(0)
    )
    records_table.upsert(records_df.subtract(records_table.read()))
    output_registry.upsert(approvals.registry_changes(versions_df, outcomes_df))

    return approvals.with_final_flag(outcomes_df).select(
        "decision_id",
        "approval_id",
        MODEL,
        "outcome",
        "promoted_version",
        "archived_version",
        "is_final",
    )


@frees_scratch
def run_approval_state(
    spark: SparkSession, decisions: str, requests: str, output: str
) -> DataFrame:
    """Aggregate each request and its decisions into one record, without reading the registry.

    Writes the records to ``approval_state``, and decisions that are invalid or have no matching
    request to ``decision_errors``. Returns the approval records.
    """
    requests_df = read_table(spark, requests, REQUESTS)
    decisions_df = read_table(spark, decisions, DECISIONS)
    errors_df = approvals.invalid_decisions(
        decisions_df, approvals.submitted_requests(requests_df)
    )
    write_parquet(errors_df, output, "decision_errors")
    return write_parquet(
        approvals.approval_records(requests_df, decisions_df), output, "approval_state"
    )


@frees_scratch
def run_version_comparison(
    spark: SparkSession,
    requests: str,
    registry: str,
    output: str,
    metrics: tuple[str, ...] = CORE_METRICS,
    role: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Compare each request's challenger and champion versions and recommend a decision.

    ``requests`` contains approval requests (drafts are ignored) or any other per-model pairs of
    ``challenger_version`` and ``champion_version``. ``role`` and ``status`` filter pairs by the
    challenger's tags. Writes ``comparisons`` (one nested document per pair) and ``unknown_versions``
    (pairs that reference an unregistered version). Returns one row per pair and metric.
    """
    relaxed_schema = REQUESTS.relaxed("approval_id", "created_at")
    requests_df = approvals.submitted_requests(
        read_table(spark, requests, relaxed_schema, defaults={"status": "pending"})
    )
    pair_cols = [MODEL, "challenger_version", "champion_version"]
    pairs_df = requests_df.select("approval_id", *pair_cols)
    versions_df = read_table(spark, registry, REGISTRY)
    if role is not None or status is not None:
        challengers_df = list_versions(versions_df, role, status).select(
            MODEL, col("version_no").alias("challenger_version")
        )
        pairs_df = lookup_join(
            pairs_df, challengers_df, challengers_df.columns, "left_semi"
        )

    comparisons_df = materialize(compare_versions(pairs_df, versions_df, metrics))
    write_json(comparisons_df, output, "comparisons")
    unknown_versions_df = comparisons_df.filter(
        col("recommendation") == "UNKNOWN_VERSION"
    )
    write_json(
        unknown_versions_df.select("approval_id", *pair_cols),
        output,
        "unknown_versions",
    )
    per_metric_df = comparisons_df.select(
        "*", explode("comparison").alias("metric", "result")
    )
    return per_metric_df.select(
        "approval_id", "metric", *pair_cols, "result.*", "recommendation"
    )
