"""Evaluation and quality gates for stored models on labelled files, using each model's own features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    size,
    transform,
    when,
)

from modelwatch.columns import ALL_METRICS, DEFAULT_MODEL, LABEL, MODEL, VERSION
from modelwatch.functions.maps import entries_as_columns
from modelwatch.functions.values import as_number, prevent_filter_pushdown
from modelwatch.jobs.evaluate import build_evaluation_reports, top_feature_count
from modelwatch.operators import uploads as files
from modelwatch.operators.forests import find_corrupt_forests, top_importances
from modelwatch.operators.manifests import ManifestForests, split_features
from modelwatch.operators.metrics import all_metrics
from modelwatch.operators.quality import label_error
from modelwatch.operators.uploads import LABEL_HEADER, LINE_COLUMNS, Uploads
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import GatePolicy
from modelwatch.sources.batches import read_batches
from modelwatch.sources.schemas import FORESTS
from modelwatch.sources.sinks import write_json, write_parquet
from modelwatch.sources.tables import read_table

_FOREST_KEY = [MODEL, VERSION]


@frees_scratch
def run_own_features_evaluation(
    spark: SparkSession,
    forests: str,
    tests: str,
    output: str,
    policy: GatePolicy = GatePolicy(),
    target: str = LABEL_HEADER,
    model_name: str = DEFAULT_MODEL,
    lines_table: bool = False,
) -> DataFrame:
    """Evaluate each stored forest on its model's labelled files and apply quality gates.

    A forest requires only the features it splits on, which can have any name. Each is read from the first
    matching column (case-insensitive), and the label is read from ``target``. Other columns are ignored.
    Files are CSV or Parquet, and ``model_name`` is the default when the directory specifies no model.

    Writes ``reports`` (one nested document per forest), ``unused_files`` (per forest, files missing a
    feature or the label), ``quarantine`` (malformed lines and each forest's invalid records)
    and ``not_evaluated``. Returns one row per forest.
    """
    nodes = read_table(spark, forests, FORESTS)
    batch = read_batches(spark, tests, model_name, lines_table=lines_table)
    uploads = Uploads(batch.lines)
    manifests = LookupTable(split_features(nodes))
    pairs = materialize(
        _resolve_feature_positions(
            manifests.attach(uploads.files, [MODEL], "left"), target
        )
    )
    unused = pairs.filter(col("problem").isNotNull()).drop("feature_places")
    write_json(
        unused.unionByName(batch.unreadable, allowMissingColumns=True),
        output,
        "unused_files",
    )

    valid_pairs = pairs.filter(col("problem").isNull())
    valid_rows = _parse_and_quarantine_records(uploads, valid_pairs, target, output)
    scored = ManifestForests(nodes, manifests).score(valid_rows, [*_FOREST_KEY, LABEL])
    corrupt_forests = materialize(find_corrupt_forests(nodes, features=None))
    importances = top_importances(nodes, top_feature_count(policy), manifests.rows)
    evaluated = (
        all_metrics(scored, _FOREST_KEY)
        .join(importances, _FOREST_KEY, "left")
        .join(corrupt_forests, _FOREST_KEY, "left")
    )
    reports = write_json(
        manifests.rows.withColumn("feature_count", size("features").cast("long"))
        .join(
            valid_pairs.groupBy(*_FOREST_KEY).agg(count("*").alias("test_files")),
            _FOREST_KEY,
            "left",
        )
        .join(build_evaluation_reports(evaluated, policy), _FOREST_KEY, "left")
        .fillna(
            {
                "test_files": 0,
                "test_rows": 0,
                "status": "no_test_data",
                "promotion_eligible": False,
            }
        ),
        output,
        "reports",
    )

    reason = (
        when(col("test_files") == 0, "no_suitable_file")
        .when(col("damage").isNotNull(), "damaged_forest")
        .otherwise("no_usable_test_rows")
    )
    not_evaluated = (
        reports.filter(col("test_rows") == 0)
        .drop("damage")
        .join(corrupt_forests, _FOREST_KEY, "left")
    )
    write_json(
        not_evaluated.select(*_FOREST_KEY, reason.alias("reason"), "damage"),
        output,
        "not_evaluated",
    )
    metrics = entries_as_columns("metrics", ALL_METRICS)
    return reports.select(
        *_FOREST_KEY, "feature_count", "test_files", "test_rows", *metrics, "status"
    )


def _resolve_feature_positions(pairs: DataFrame, target: str) -> DataFrame:
    """Resolve feature column positions for each (file, forest) pair, setting ``problem`` on invalid pairs."""

    def lowercase_names(array_column: str) -> Column:
        return transform(array_column, lambda name: lower(name))

    missing_features = F.filter(
        "features", lambda _, index: col("feature_places")[index] < 0
    )
    error = (
        when(col(VERSION).isNull(), "no_stored_forest")
        .when(size(missing_features) > 0, "missing_features")
        .when(~array_contains("header", target), "no_label")
    )
    return pairs.withColumn(
        "feature_places",
        files.header_indices(lowercase_names("features"), lowercase_names("header")),
    ).select(
        "file_id",
        "file_name",
        *_FOREST_KEY,
        "feature_places",
        missing_features.alias("absent"),
        error.alias("problem"),
    )


def _parse_and_quarantine_records(
    uploads: Uploads, valid_pairs: DataFrame, target: str, output: str
) -> DataFrame:
    """Return each record's label and feature ``values`` per compatible forest, quarantining invalid records.

    Each record is parsed once, regardless of how many forests are evaluated on it.
    """
    parsed_columns = {
        "numbers": transform("fields", as_number),
        LABEL: files.label_cell(target),
    }
    lines = materialize(
        uploads.body.withColumns(parsed_columns).select(
            *LINE_COLUMNS, MODEL, "is_broken", *parsed_columns
        )
    )
    joined = lookup_join(
        lines.filter("NOT is_broken"),
        valid_pairs.select("file_id", VERSION, "feature_places"),
        ["file_id"],
    )
    values = transform("feature_places", lambda position: get("numbers", position))
    reason = coalesce(
        label_error(), when(files.has_nulls("values"), "unusable_features")
    )
    records = joined.withColumn("values", prevent_filter_pushdown(values)).withColumn(
        "reason", reason
    )

    invalid_rows = records.filter(col("reason").isNotNull()).select(
        *LINE_COLUMNS, *_FOREST_KEY, "reason"
    )
    malformed = lines.filter("is_broken").select(
        *LINE_COLUMNS, MODEL, lit("broken_line").alias("reason")
    )
    write_parquet(
        invalid_rows.unionByName(malformed, allowMissingColumns=True),
        output,
        "quarantine",
    )
    return records.filter(col("reason").isNull())
