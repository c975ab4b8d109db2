"""Streaming validation of raw CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, size, when

from modelwatch.columns import DEFAULT_MODEL, MODEL
from modelwatch.filesystem import join_path
from modelwatch.operators.uploads import (
    FEATURE_HEADERS,
    Uploads,
    missing_headers,
    check_lines,
)
from modelwatch.scaling.scratch import materialize
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.schemas import TRAIN
from modelwatch.sources.tables import empty_table
from modelwatch.sources.uploads import read_lines
from modelwatch.streaming.landing import drain_landing_folder
from modelwatch.streaming.runtime import MicroBatchLog

_CLEAN_SCHEMA = {"batch_id": "bigint", MODEL: "string", **TRAIN.columns}
_REJECTED_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    MODEL: "string",
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
}
_TOTALS_SCHEMA = {
    "files_accepted": "bigint",
    "files_refused": "bigint",
    "clean_records": "bigint",
    "dirty_records": "bigint",
    "broken_lines": "bigint",
    "amount_sum": "double",
}


def run_upload_stream(
    spark: SparkSession,
    uploads: str,
    output: str,
    model_name: str = DEFAULT_MODEL,
    max_files: int | None = None,
) -> DataFrame:
    """Split new CSV files into valid and rejected records, and update the running totals.

    A file whose header lacks a feature is rejected entirely. Records whose features are all numeric
    are appended to ``clean``, one batch per file, for the scoring jobs to read. Everything else
    goes to ``quarantine``. A multipart upload is counted once, regardless of when its parts arrive.
    Every file is ingested once, whatever its name, and is recorded in ``arrivals``. Returns the
    ``totals`` table, with one row per model.
    """
    clean_sink = MicroBatchLog(spark, join_path(output, "clean"), _CLEAN_SCHEMA)
    quarantine_sink = MicroBatchLog(
        spark, join_path(output, "quarantine"), _REJECTED_SCHEMA
    )
    empty_totals_df = empty_table(spark, {MODEL: "string", **_TOTALS_SCHEMA})
    totals_table = KeyedTable(join_path(output, "totals"), [MODEL], empty_totals_df)
    seen_files = KeyedTable(
        join_path(output, "files"),
        ["file_id"],
        empty_table(spark, {"file_id": "bigint"}),
    )

    def ingest_batch(paths: list[str], micro_batch_id: int) -> None:
        batch_uploads = Uploads(read_lines(spark, paths, model_name))
        lines_df = materialize(
            check_lines(batch_uploads).select(*_REJECTED_SCHEMA, *TRAIN.columns)
        )
        rejection_reason = when(
            size(missing_headers(FEATURE_HEADERS)) > 0, "missing_columns"
        )
        new_files_df = materialize(
            batch_uploads.files.join(
                seen_files.read(before=micro_batch_id), "file_id", "left_anti"
            )
        )
        headers_df = new_files_df.withColumns(
            {
                "line_no": lit(1),
                "line_text": col("header_text"),
                "reason": rejection_reason,
            }
        )
        checked_df = lines_df.unionByName(
            headers_df.select(*_REJECTED_SCHEMA), allowMissingColumns=True
        )

        valid_df = lines_df.filter(col("reason").isNull())
        clean_sink.append(
            valid_df.withColumnRenamed("file_id", "batch_id"), micro_batch_id
        )
        quarantine_sink.append(
            checked_df.filter(col("reason").isNotNull()), micro_batch_id
        )
        seen_files.upsert(new_files_df, micro_batch_id)
        grouped_totals = (
            _compute_ingestion_totals(checked_df)
            .unionByName(totals_table.read(before=micro_batch_id))
            .groupBy(MODEL)
        )
        totals_table.upsert(
            grouped_totals.agg(*(F.sum(name).alias(name) for name in _TOTALS_SCHEMA)),
            micro_batch_id,
        )

    drain_landing_folder(spark, uploads, ingest_batch, output, "uploads", max_files)
    return totals_table.read()


def _compute_ingestion_totals(lines_df: DataFrame) -> DataFrame:
    """Compute per-model totals for one micro-batch from its header and body lines and their ``reason``."""
    is_header = col("line_no") == 1
    reason = col("reason")
    is_clean = ~is_header & reason.isNull()
    return lines_df.groupBy(MODEL).agg(
        count_if(is_header & reason.isNull()).alias("files_accepted"),
        count_if(is_header & reason.isNotNull()).alias("files_refused"),
        count_if(is_clean).alias("clean_records"),
        count_if(reason == "unusable_features").alias("dirty_records"),
        count_if(reason == "broken_line").alias("broken_lines"),
        F.sum(when(is_clean, col("amount")).otherwise(0.0)).alias("amount_sum"),
    )
