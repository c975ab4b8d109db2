"""Preparing labelled transactions for training."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit

from modelwatch.columns import BROKEN_LINE, FEATURES, LABEL
from modelwatch.functions.maps import struct_of
from modelwatch.functions.values import is_binary
from modelwatch.operators import quality
from modelwatch.operators.splits import split_rows
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import SplitSettings
from modelwatch.sources.prepared import save_splits_with_metrics
from modelwatch.sources.schemas import TRAIN
from modelwatch.sources.sinks import write_json, write_parquet
from modelwatch.sources.tables import literal_rows, read_table

log = logging.getLogger(__name__)

_SIZES = "array<struct<split: string, row_count: bigint, fraud_count: bigint, feature_count: bigint>>"


@frees_scratch
def run_prepare(
    spark: SparkSession,
    transactions: str,
    output: str,
    split: SplitSettings = SplitSettings(),
    stratify: bool = True,
    usable_only: bool = False,
) -> DataFrame:
    """Validate labelled transactions, split them into train and test sets, and save both.

    Rows without a valid label and malformed CSV lines are quarantined. Missing features only log a
    warning, unless ``usable_only`` is set, which also quarantines those rows. With ``stratify``, class
    proportions are preserved, and a class with a single row raises ``ValueError``.

    Writes ``binary`` and ``csv`` (the splits), ``quarantine``, ``missing_values`` and ``result``.
    Returns the written row counts for each split and the quarantine. Metrics are observed during the
    write passes, which avoids extra scans and counts retried tasks only once.
    """
    rows = read_table(spark, transactions, TRAIN, fill=False, keep_broken=True)
    rows = rows.select(
        *(name for name in (*TRAIN.columns, BROKEN_LINE) if name in rows.columns)
    )
    records = rows.drop(BROKEN_LINE)
    reason = quality.broken_line_or_error(
        rows, quality.training_row_error() if usable_only else quality.label_error()
    )
    is_rejected = col("reason").isNotNull()
    observation = Observation()
    class_sizes = array(*(count_if(col(LABEL) == label) for label in (0, 1))).alias(
        "class_sizes"
    )
    aggregates = [
        *quality.missing_value_counts(records),
        class_sizes,
        _size("quarantine", is_rejected),
    ]
    rejected = materialize(
        rows.withColumn("reason", reason)
        .observe(observation, *aggregates)
        .filter(is_rejected)
    )
    metrics = observation.get
    if stratify and 1 in metrics["class_sizes"]:
        raise ValueError(
            f"class {metrics['class_sizes'].index(1)} has only one row and cannot be split"
        )
    write_parquet(rejected, output, "quarantine")
    _report_missing_values(
        spark,
        dict(zip(records.columns, metrics["counts"])),
        metrics["row_count"],
        output,
    )

    valid_rows = (
        quality.usable_rows(records)
        if usable_only
        else records.filter(is_binary(LABEL))
    )
    split_examples = split_rows(
        valid_rows, split, stratify=LABEL if stratify else None, keep_draw=True
    )
    sizes = save_splits_with_metrics(
        split_examples,
        output,
        *(_size(n, col("split") == n) for n in ("train", "test")),
    )
    split_stats = [
        {
            "split": name,
            "row_count": row_count,
            "fraud_count": fraud_count,
            "feature_count": len(FEATURES),
        }
        for name, (row_count, fraud_count) in {
            **sizes,
            "quarantine": metrics["quarantine"],
        }.items()
    ]
    result = literal_rows(
        spark, [{"splits": split_stats}], {"splits": _SIZES}
    ).withColumns(
        {
            "features": lit(list(FEATURES)),
            "settings": struct_of({**vars(split), "stratified": stratify}),
        }
    )
    return write_json(result, output, "result").select(inline("splits"))


def _size(name: str, condition: Column) -> Column:
    """Return an aggregate of ``[row count, fraud count]`` for the rows matching ``condition``."""
    return array(count_if(condition), count_if(condition & (col(LABEL) == 1))).alias(
        name
    )


def _report_missing_values(
    spark: SparkSession, gaps: dict[str, int], row_count: int, output: str
) -> None:
    stats = {"row_count": row_count, "counts": list(gaps.values())}
    stats_df = literal_rows(
        spark, [stats], {"row_count": "bigint", "counts": "array<bigint>"}
    )
    write_json(
        quality.missing_value_report(stats_df, list(gaps)), output, "missing_values"
    )
    if missing_counts := {name: count for name, count in gaps.items() if count}:
        log.warning("Missing values: %s", missing_counts)
