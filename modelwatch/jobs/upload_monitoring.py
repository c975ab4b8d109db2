"""Score a folder of uploads and monitor each model using the written predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_element_at

from modelwatch.columns import (
    CORE_METRICS,
    DEFAULT_MODEL,
    FEATURES,
    LABEL,
    MODEL,
    PREDICTION,
    PROBABILITY,
)
from modelwatch.filesystem import join_path
from modelwatch.functions.maps import entries_as_columns
from modelwatch.jobs.monitoring import monitor, read_reported_test_size
from modelwatch.jobs.uploads import score_uploads
from modelwatch.operators.splits import select_baseline
from modelwatch.operators.uploads import (
    LABEL_HEADER,
    Uploads,
    label_cell,
    transaction_columns,
)
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import MONITORING_DEGRADATION, DegradationRules, DriftRules
from modelwatch.sources.schemas import HISTORY, HOLDOUT
from modelwatch.sources.tables import read_or_empty
from modelwatch.sources.uploads import read_uploads

# Columns appended after each line's original fields in the predictions output.
_APPENDED_SCHEMA = {"line_no": "bigint", PREDICTION: "int", PROBABILITY: "double"}


@frees_scratch
def run_upload_monitoring(
    spark: SparkSession,
    uploads: str,
    registry: str,
    forests: str,
    output: str,
    baseline: str | None = None,
    history: str | None = None,
    drift_rules: DriftRules = DriftRules(),
    degradation: DegradationRules = MONITORING_DEGRADATION,
    fallback_baseline: bool = False,
    preparation: str | None = None,
    model_name: str = DEFAULT_MODEL,
    lines_table: bool = False,
) -> DataFrame:
    """Score CSV files with differing schemas, then monitor each model using the written predictions.

    The id, time and label columns are optional in each file, and all labels on scored records are used.
    Writes the ``upload-inference`` outputs, with line numbers, under ``scores`` and the
    ``monitoring`` outputs under ``monitoring``. Returns one row per model that has an upload.
    """
    baseline_df = read_or_empty(spark, baseline, HOLDOUT, spread=True)
    history_df = read_or_empty(spark, history, HISTORY)
    batch = Uploads(read_uploads(spark, uploads, model_name, lines_table=lines_table))
    file_summaries = score_uploads(
        batch, registry, forests, join_path(output, "scores"), list(_APPENDED_SCHEMA)
    )
    scored = materialize(
        _read_predictions(file_summaries, join_path(output, "scores", "predictions"))
    )
    if fallback_baseline:
        baseline_df = select_baseline(
            scored,
            baseline_df,
            ["file_id", "line_no"],
            read_reported_test_size(spark, preparation),
        )

    label_counts = scored.groupBy(MODEL).agg(count(LABEL).alias("labelled_rows"))
    scored_counts = file_summaries.groupBy(MODEL).agg(
        F.sum("scored_rows").alias("scored_rows")
    )
    models = scored_counts.join(label_counts, MODEL, "left").fillna(0)
    monitoring_path = join_path(output, "monitoring")
    summaries = monitor(
        scored,
        baseline_df,
        history_df,
        monitoring_path,
        FEATURES,
        drift_rules,
        degradation,
        models,
    )
    metrics = entries_as_columns("metrics", CORE_METRICS)
    return summaries.select(
        MODEL,
        "scored_rows",
        "fraud_predictions",
        "labelled_rows",
        *metrics,
        "retraining",
    )


def _read_predictions(file_summaries: DataFrame, path: str) -> DataFrame:
    """Read the scored records of the given files.

    Score columns are read by position because an upload may have columns with the same names.
    """
    records = Uploads(read_uploads(file_summaries.sparkSession, path)).records
    appended_cols = [
        try_element_at("fields", lit(index)).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(
            _APPENDED_SCHEMA.items(), start=-len(_APPENDED_SCHEMA)
        )
    ]
    parsed_df = records.select(
        "file_id",
        *transaction_columns(FEATURES),
        label_cell(LABEL_HEADER).alias(LABEL),
        *appended_cols,
    )
    return lookup_join(parsed_df, file_summaries.select("file_id", MODEL), ["file_id"])
