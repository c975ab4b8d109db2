"""Read and write JSON training run reports, with metrics and feature importances as nested objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_from_entries

from modelwatch.columns import MODEL
from modelwatch.filesystem import join_path
from modelwatch.functions.maps import columns_as_map, map_or_empty
from modelwatch.sources.schemas import METRICS_TYPE
from modelwatch.sources.sinks import read_json_output, write_json

_SECTIONS = ("metrics", "feature_importance")
_REPORT_SCHEMA = f"run_id bigint, {MODEL} string, metrics {METRICS_TYPE}, feature_importance {METRICS_TYPE}"


def write_run_reports(runs_df: DataFrame, folder: str) -> str:
    """Write one report per run, overwriting existing reports, and return the output path."""
    reports_df = runs_df.select(
        "run_id",
        MODEL,
        map_or_empty(col("metrics")).alias("metrics"),
        map_or_empty(map_from_entries("importances")).alias("feature_importance"),
    )
    write_json(reports_df, folder, "run_reports")
    return join_path(folder, "run_reports")


def read_run_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read reports as one row per run, ``section`` and ``entry_name``. Raises if the path is missing."""
    sections = explode(columns_as_map(_SECTIONS)).alias("section", "entries")
    return (
        read_json_output(spark, path, _REPORT_SCHEMA)
        .select("run_id", MODEL, sections)
        .select("*", explode("entries").alias("entry_name", "entry_value"))
        .select("run_id", "section", "entry_name", MODEL, "entry_value")
    )
