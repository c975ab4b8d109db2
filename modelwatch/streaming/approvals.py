"""Incremental updates to approval records from requests and decisions that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelwatch.columns import MODEL
from modelwatch.filesystem import join_path
from modelwatch.operators import approvals
from modelwatch.settings import GatePolicy
from modelwatch.sources.schemas import DECISIONS, REQUESTS
from modelwatch.sources.sinks import write_parquet
from modelwatch.streaming.landing import LandingFileSource
from modelwatch.streaming.runtime import MicroBatchLog, RunningAggregateTable

_MERGE_AGGREGATES = {
    **dict.fromkeys((MODEL, "created_at", "last_decision", "last_comment"), F.max),
    "first_decided_at": F.min,
}


def run_approvals_stream(
    spark: SparkSession,
    requests: str,
    decisions: str,
    output: str,
    timeout_hours: int = GatePolicy.approval_timeout_hours,
    max_files: int | None = None,
) -> DataFrame:
    """Merge new requests and decisions into the ``approval_records`` table.

    The two streams are unioned and aggregated by ``approval_id`` rather than joined. Only maxima,
    minima and counts are stored, so arrival order does not matter: a decision that precedes its
    request is held in a record with a null model. ``set_aside`` lists unmatched and invalid
    decisions as of the end of the run. Decisions are deduplicated against ``decision_log``, so no
    streaming state is needed. Returns the records whose request has arrived.
    """
    source = LandingFileSource(
        spark, [(requests, REQUESTS), (decisions, DECISIONS)], max_files, _to_events
    )
    decision_log = MicroBatchLog(
        spark, join_path(output, "decision_log"), DECISIONS.columns
    )
    aggregates = [
        F.max(name).alias(name) for name in (MODEL, "created_at")
    ] + approvals.decision_aggregates()
    derived_columns = approvals.record_columns(timeout_hours)
    records_table = RunningAggregateTable(
        join_path(output, "approval_records"),
        source.nothing(),
        ["approval_id"],
        aggregates,
        derived_columns,
        _MERGE_AGGREGATES,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_decision = col("decision_id").isNotNull()
        valid_df = approvals.valid_decisions(
            decision_log.append(batch_df.filter(is_decision), batch_id)
        )
        new_decisions_df = valid_df.join(
            decision_log.read(before=batch_id), "decision_id", "left_anti"
        )
        records_table.fold(
            batch_df.filter(~is_decision).unionByName(
                new_decisions_df, allowMissingColumns=True
            ),
            batch_id,
        )

    source.drain(process_batch, output, "approval_records")
    requested_df = (
        records_table.read()
        .filter(col(MODEL).isNotNull())
        .select("approval_id", MODEL, *derived_columns)
    )
    write_parquet(
        approvals.invalid_decisions(decision_log.read(), requested_df),
        output,
        "set_aside",
    )
    return requested_df


def _to_events(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    submitted_df = approvals.submitted_requests(requests).select(
        "approval_id", MODEL, "created_at"
    )
    return submitted_df.unionByName(
        decisions.withColumn("verdict", approvals.verdict()), allowMissingColumns=True
    )
