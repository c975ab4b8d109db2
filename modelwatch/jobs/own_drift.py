"""Drift detection on the numeric columns shared by two sets of files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from modelwatch.columns import DEFAULT_MODEL, MODEL, PREDICTION, PROBABILITY
from modelwatch.functions.values import as_number, is_finite
from modelwatch.operators import drift
from modelwatch.operators.distributions import compare_sides
from modelwatch.operators.uploads import LABEL_HEADER, LINE_COLUMNS, Uploads
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.ordered import numbered
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import DriftRules
from modelwatch.sources.batches import read_batches
from modelwatch.sources.sinks import write_json, write_parquet

_COLUMN_KEY = [MODEL, "column_name"]
_SIDES = {"baseline": True, "current": False}


@frees_scratch
def run_own_columns_drift(
    spark: SparkSession,
    current: str,
    output: str,
    baseline: str | None = None,
    target: str = LABEL_HEADER,
    ignored: tuple[str, ...] = (),
    drift_rules: DriftRules = DriftRules(),
    model_name: str = DEFAULT_MODEL,
    lines_table: bool = False,
) -> DataFrame:
    """Report drift per model on all shared numeric columns, without requiring a feature list.

    The baseline and current data are CSV or Parquet files, such as a saved test set and prediction
    output. Columns are resolved from each file's header by exact name. Without a ``baseline``, the older
    half of a model's files, by ``file_id``, is compared with the newer half. The ``target``, prediction,
    probability and ``ignored`` columns are excluded, as are non-numeric and non-finite values.

    Writes ``drift`` (per model and column), ``left_out`` (columns that are non-numeric or missing from one
    side), ``quarantine``, ``unreadable_files`` and ``summaries`` (per model: baseline and current sizes
    and the columns analyzed, or why drift detection was ``skipped``). Returns the compared columns.
    """
    batches = [
        read_batches(spark, path, model_name, lines_table=lines_table)
        for path in (baseline, current)
        if path
    ]
    uploads = [Uploads(batch.lines) for batch in batches]
    files, body = (
        _union_baseline_and_current(*uploads)
        if baseline
        else _split_uploads_by_age(*uploads)
    )
    write_json(
        reduce(DataFrame.union, (batch.unreadable for batch in batches)),
        output,
        "unreadable_files",
    )

    parsed_columns = {
        "numbers": transform("fields", as_number),
        "line_text": when(body.is_broken, body.line_text),
    }
    lines = materialize(body.withColumns(parsed_columns).drop("fields", "places"))
    write_parquet(
        lines.filter("is_broken").select(*LINE_COLUMNS, MODEL, "is_base"),
        output,
        "quarantine",
    )
    records = lines.filter("NOT is_broken")
    excluded = [target, PREDICTION, PROBABILITY, *ignored]

    drift_results = drift.detect_feature_drift(
        compare_sides(
            _extract_numeric_cells(records, excluded), _COLUMN_KEY, ["value"]
        ),
        drift_rules,
    )
    result_columns = ["n_base", "n_cur", "test_name", "statistic", "p_value", "drifted"]
    report = write_json(
        drift_results.select(*_COLUMN_KEY, *result_columns), output, "drift"
    )
    write_json(_find_skipped_columns(files, report, excluded), output, "left_out")
    summaries = write_json(
        _build_summaries(files, records, report, drift_rules), output, "summaries"
    )
    return report.drop("p_value").join(summaries.select(MODEL, "dataset_drift"), MODEL)


def _union_baseline_and_current(
    baseline: Uploads, current: Uploads
) -> tuple[DataFrame, DataFrame]:
    """Union the files and the lines of both inputs, flagged by ``is_base``. Their file IDs may overlap."""

    def union_with_flag(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
        return baseline_df.withColumn("is_base", lit(True)).unionByName(
            current_df.withColumn("is_base", lit(False))
        )

    return union_with_flag(baseline.files, current.files), union_with_flag(
        baseline.body, current.body
    )


def _split_uploads_by_age(uploads: Uploads) -> tuple[DataFrame, DataFrame]:
    """Return files and lines, flagging the older half (rounded down) of each model's files as ``is_base``."""
    ranked = numbered(
        uploads.files.select(MODEL, "file_id"), [MODEL], ["file_id"], "place"
    )
    with_counts = lookup_join(ranked, uploads.files.groupBy(MODEL).count(), [MODEL])
    baseline_flags = LookupTable(
        with_counts.select(
            "file_id", (2 * col("place") <= col("count")).alias("is_base")
        )
    )
    return baseline_flags.attach(uploads.files, ["file_id"]), baseline_flags.attach(
        uploads.body, ["file_id"]
    )


def _extract_numeric_cells(records: DataFrame, excluded: Sequence[str]) -> DataFrame:
    cells = records.select(
        MODEL, "is_base", "header", posexplode("numbers").alias("place", "value")
    )
    named_cells = cells.withColumn("column_name", col("header")[col("place")])
    return named_cells.filter(is_finite("value") & ~col("column_name").isin(*excluded))


def _find_skipped_columns(
    files: DataFrame, report: DataFrame, excluded: Sequence[str]
) -> DataFrame:
    columns = files.select(MODEL, "is_base", explode("header").alias("column_name"))
    presence_flags = [
        bool_or(col("is_base") == is_base).alias(f"in_{side}")
        for side, is_base in _SIDES.items()
    ]
    reason = (
        when(col("column_name").isin(*excluded), "no_feature")
        .when(col("in_baseline") & col("in_current"), "no_numbers")
        .otherwise("one_sided")
    )
    skipped = (
        columns.groupBy(*_COLUMN_KEY)
        .agg(*presence_flags)
        .join(report, _COLUMN_KEY, "left_anti")
    )
    return skipped.withColumn("reason", reason)


def _build_summaries(
    files: DataFrame, records: DataFrame, report: DataFrame, rules: DriftRules
) -> DataFrame:
    def count_by_side(df: DataFrame, unit: str) -> DataFrame:
        counts = (
            count_if(col("is_base") == is_base).alias(f"{side}_{unit}")
            for side, is_base in _SIDES.items()
        )
        return df.groupBy(MODEL).agg(*counts)

    analyzed_columns = report.groupBy(MODEL).agg(
        sort_array(collect_list("column_name")).alias("columns_analyzed")
    )
    skip_reason = (
        when(col("baseline_rows") == 0, "no_baseline")
        .when(col("current_rows") == 0, "no_current_rows")
        .when(col("features_compared") == 0, "no_shared_numeric_column")
    )
    return (
        count_by_side(files, "files")
        .join(count_by_side(records, "rows"), MODEL, "left")
        .join(drift.dataset_drift(report, [MODEL], rules), MODEL, "left")
        .join(analyzed_columns, MODEL, "left")
        .fillna(0)
        .withColumn("skipped", skip_reason)
    )
