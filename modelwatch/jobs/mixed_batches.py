"""Score a directory of batches with mixed formats and schemas, preserving all input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    repeat,
    size,
    transform,
    when,
    zip_with,
)

from modelwatch.columns import (
    DEFAULT_MODEL,
    MODEL,
    PREDICTION,
    PROBABILITY,
    UPLOAD_HEADERS,
    VERSION,
)
from modelwatch.functions.csv_text import is_present, join_fields
from modelwatch.functions.maps import map_of
from modelwatch.functions.values import as_number, prevent_filter_pushdown
from modelwatch.operators import uploads as files
from modelwatch.operators.forests import StoredForests, serving_versions
from modelwatch.operators.manifests import ManifestForests, declared_features
from modelwatch.operators.uploads import LINE_COLUMNS, Uploads
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.sources.batches import read_batches
from modelwatch.sources.listing import list_files, collect_path_patterns
from modelwatch.sources.schemas import FORESTS, REGISTRY
from modelwatch.sources.sinks import publish_csv_lines, publish_json, publish_quarantine
from modelwatch.sources.tables import read_or_empty, read_table
from modelwatch.sources.uploads import file_attributes, read_lines

_SCORE_SCHEMA = {PREDICTION: "bigint", PROBABILITY: "double"}


@frees_scratch
def run_mixed_inference(
    spark: SparkSession,
    batches: str,
    forests: str,
    output: str,
    registry: str | None = None,
    model_name: str = DEFAULT_MODEL,
    lines_table: bool = False,
) -> DataFrame:
    """Score CSV and Parquet batches using each file's own schema, passing all columns through.

    Each batch is scored with its model's champion, falling back to the local forest, and needs a column
    for each feature in that forest's manifest (``V1`` to ``V28`` and ``Amount`` by default). ``model_name``
    applies to files whose directory does not specify a model. Files are parsed independently.

    Writes, per file: ``predictions``, all records under the file's own header, with the two score columns
    appended or replacing same-named columns, and empty unless all features are numeric; ``quarantine``,
    the unscored lines with a reason; and ``summaries``, whose ``status`` is 'scored' or the reason
    the file was rejected. Rescoring a file overwrites all three.

    Returns each column's type, non-empty count and checksum, computed from the written predictions.
    """
    batch_input = read_batches(spark, batches, model_name, lines_table=lines_table)
    uploads = Uploads(batch_input.lines)
    nodes = read_table(spark, forests, FORESTS)
    versions = serving_versions(
        read_or_empty(spark, registry, REGISTRY), StoredForests(nodes)
    )
    manifests = LookupTable(declared_features(nodes).join(versions, [MODEL, VERSION]))
    file_metadata = materialize(
        _resolve_feature_positions(manifests.attach(uploads.files, [MODEL], "left"))
    )
    lines = materialize(
        _score_lines(uploads, file_metadata, ManifestForests(nodes, manifests))
    )

    summaries = materialize(
        _build_summaries(file_metadata, lines, batch_input.unreadable)
    )
    prediction_files = _publish_predictions(lines, file_metadata, summaries, output)
    unscored_df = lines.filter(col("reason").isNotNull()).select(
        *LINE_COLUMNS, "reason"
    )
    publish_quarantine(unscored_df, summaries.select("file_id"), output)
    publish_json(summaries, output, "summaries", "file_id")
    return _compute_checksums(
        Uploads(read_lines(spark, collect_path_patterns(prediction_files)))
    )


def _resolve_feature_positions(headers: DataFrame) -> DataFrame:
    """Add each file's feature column indices, missing columns and rejection reason (``refusal``), if any."""
    required_cols = transform(
        "features", lambda name: coalesce(map_of(UPLOAD_HEADERS)[name], name)
    )
    missing_cols = array_except(required_cols, "header")
    reason = when(col(VERSION).isNull(), "no_model").when(
        size(missing_cols) > 0, "missing_columns"
    )
    return headers.withColumns(
        {
            "feature_places": files.header_indices(required_cols),
            "absent_columns": missing_cols,
            "refusal": reason,
        }
    )


def _score_lines(
    uploads: Uploads, file_metadata: DataFrame, forests: ManifestForests
) -> DataFrame:
    """Return each line with its prediction or failure ``reason``, and its output text, if any, in ``written``."""
    lines = lookup_join(
        uploads.body,
        file_metadata.select("file_id", VERSION, "feature_places", "refusal"),
        ["file_id"],
    )
    reason = coalesce(
        when(col("is_broken"), "broken_line"),
        "refusal",
        when(files.has_nulls("values"), "unusable_features"),
    )
    parsed_df = lines.withColumn(
        "values", prevent_filter_pushdown(files.numeric_cells_at("feature_places"))
    )
    passthrough_cols = [
        *LINE_COLUMNS,
        MODEL,
        "header",
        "fields",
        "is_broken",
        "refusal",
        "reason",
    ]
    scored_df = forests.score(
        parsed_df.withColumn("reason", reason), passthrough_cols, col("reason").isNull()
    )
    return scored_df.select(
        *LINE_COLUMNS,
        MODEL,
        "is_broken",
        PREDICTION,
        coalesce("reason", when(col(PREDICTION).isNull(), "damaged_forest")).alias(
            "reason"
        ),
        when(~col("is_broken") & col("refusal").isNull(), _format_scored_line()).alias(
            "written"
        ),
    )


def _format_scored_line() -> Column:
    """Add the scores to a record's CSV line, reserializing it only if it already has a score column."""
    scores = {
        name: coalesce(col(name).cast("string"), lit("")) for name in _SCORE_SCHEMA
    }
    padded_line = concat("line_text", repeat(lit(","), size("header") - size("fields")))
    fields = zip_with(
        _output_header(),
        "fields",
        lambda name, value: coalesce(map_of(scores)[name], value, lit("")),
    )
    has_score_cols = arrays_overlap("header", lit(list(_SCORE_SCHEMA)))
    return when(has_score_cols, join_fields(fields)).otherwise(
        concat_ws(",", padded_line, *scores.values())
    )


def _output_header() -> Column:
    return concat("header", array_except(lit(list(_SCORE_SCHEMA)), "header"))


def _build_summaries(
    file_metadata: DataFrame, lines: DataFrame, unreadable_files: DataFrame
) -> DataFrame:
    counts = lines.groupBy("file_id").agg(
        *files.line_counts(),
        count(PREDICTION).alias("scored_rows"),
        count_if(col(PREDICTION) == 1).alias("fraud_predictions"),
    )
    status = coalesce("refusal", when(col("records") == 0, "no_records"), lit("scored"))
    readable_files = (
        file_metadata.join(counts, "file_id", "left")
        .fillna(0, counts.columns)
        .select(
            *counts.columns,
            "file_name",
            MODEL,
            VERSION,
            status.alias("status"),
            "absent_columns",
        )
    )
    return readable_files.unionByName(
        unreadable_files.withColumn("status", lit("unreadable")),
        allowMissingColumns=True,
    )


def _publish_predictions(
    lines: DataFrame, file_metadata: DataFrame, summaries: DataFrame, output: str
) -> DataFrame:
    """Write predictions and return the output file listing. Clear stale predictions for rejected files."""
    key_cols = [MODEL, "file_id"]
    accepted_files = summaries.filter(col("status") == "scored")
    records = lines.filter(col("written").isNotNull()).select(
        *key_cols, "line_no", "written"
    )
    headers = file_metadata.join(accepted_files, key_cols, "left_semi").select(
        *key_cols, join_fields(_output_header())
    )
    path = publish_csv_lines(records, headers, output, "predictions")

    existing_files = materialize(
        list_files(lines.sparkSession, [path]).withColumns(file_attributes())
    )
    stale_files = existing_files.join(summaries, key_cols, "left_semi").join(
        accepted_files, key_cols, "left_anti"
    )
    if not stale_files.isEmpty():
        publish_csv_lines(
            records.limit(0),
            stale_files.select(*key_cols, lit("")).distinct(),
            output,
            "predictions",
        )
    return existing_files.join(accepted_files, key_cols, "left_semi")


def _compute_checksums(predictions: Uploads) -> DataFrame:
    cell = col("cell")
    agg_exprs = {
        "filled_cells": count_if(is_present(cell)),
        "abs_sum": F.sum(F.abs(as_number(cell))),
        "text_length": F.sum(when(is_present(cell), length(cell))),
    }
    column_type = coalesce(map_of(_SCORE_SCHEMA)[col("column_name")], "inferred_type")
    return files.infer_column_types(predictions, **agg_exprs).select(
        "file_id",
        "column_name",
        "column_no",
        column_type.alias("column_type"),
        "filled_cells",
        when(column_type != "string", col("abs_sum")).alias("abs_sum"),
        when(column_type == "string", col("text_length")).alias("text_length"),
    )
