"""Raising a retraining trigger as soon as a degraded metric record arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelwatch.columns import MODEL
from modelwatch.filesystem import join_path
from modelwatch.operators.history import detect_degradation, latest_records
from modelwatch.scaling.joins import LookupTable
from modelwatch.settings import MONITORING_DEGRADATION, DegradationRules
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.schemas import HISTORY, METRICS_TYPE
from modelwatch.sources.tables import empty_table
from modelwatch.streaming.landing import LandingFileSource
from modelwatch.streaming.runtime import MicroBatchLog

_RECORD_SCHEMA = {"record_id": "bigint", MODEL: "string", "metrics": METRICS_TYPE}
_TRIGGER_SCHEMA = {
    "record_id": "bigint",
    MODEL: "string",
    "primary_change": "double",
    "mean_change": "double",
    "reason": "string",
}


def run_degradation_stream(
    spark: SparkSession,
    history: str,
    output: str,
    degradation: DegradationRules = MONITORING_DEGRADATION,
    max_files: int | None = None,
) -> DataFrame:
    """Check each new history record for degradation against its model's previous records.

    Each model's latest records are stored in the ``recent_records`` table. Per-key streaming state
    would send all of a model's new records to one task; a table lets a backlog be split across tasks.

    A late-arriving record changes the lookback window of the records after it. Its model is then
    re-evaluated from that record onwards using the ``records`` log, so the result does not depend
    on file order or micro-batch size. The ``triggers`` table is keyed by record, and its ``status``
    becomes 'not_needed' if a late record retracts the trigger. Returns the active triggers.
    """
    record_log = MicroBatchLog(spark, join_path(output, "records"), _RECORD_SCHEMA)
    recent_table = KeyedTable(
        join_path(output, "recent_records"), [MODEL], empty_table(spark, _RECORD_SCHEMA)
    )
    empty_triggers_df = empty_table(spark, {**_TRIGGER_SCHEMA, "status": "string"})
    triggers_table = KeyedTable(
        join_path(output, "triggers"), ["record_id"], empty_triggers_df
    )
    record_id = col("record_id")
    earliest_id = col("earliest")
    is_triggered = col("status") == "triggered"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = record_log.append(batch_df, batch_id)
        recent_df = recent_table.read(before=batch_id)
        latest_ids_df = recent_df.groupBy(MODEL).agg(F.max(record_id).alias("newest"))
        id_bounds_df = (
            new_df.groupBy(MODEL)
            .agg(F.min(record_id).alias("earliest"))
            .join(latest_ids_df, MODEL, "left")
        )
        model_lookup = LookupTable(
            id_bounds_df.select(
                MODEL,
                earliest_id,
                (earliest_id < col("newest")).eqNullSafe(True).alias("late"),
            )
        )

        records_df = model_lookup.attach(new_df.union(recent_df), [MODEL]).filter(
            "NOT late"
        )
        if not model_lookup.rows.filter("late").isEmpty():
            logged_df = model_lookup.attach(record_log.read(), [MODEL]).filter("late")
            lookback_df = latest_records(
                logged_df.filter(record_id < earliest_id), degradation.lookback
            )
            records_df = records_df.union(lookback_df).union(
                logged_df.filter(record_id >= earliest_id)
            )
        evaluated_df = detect_degradation(records_df, degradation).filter(
            record_id >= earliest_id
        )
        retracted_df = evaluated_df.filter(col("late") & ~is_triggered).join(
            triggers_table.read(before=batch_id), "record_id", "left_semi"
        )
        triggers_table.upsert(
            evaluated_df.filter(is_triggered).unionByName(retracted_df), batch_id
        )
        recent_table.upsert(latest_records(records_df, degradation.lookback), batch_id)

    LandingFileSource(spark, [(history, HISTORY)], max_files).drain(
        process_batch, output, "degradation"
    )
    return triggers_table.read().filter(is_triggered).drop("status")
