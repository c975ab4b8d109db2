"""Jobs that process raw CSV uploads, each with its own header. A bad file never affects the others.

``uploads`` is the path to a CSV file or a folder of CSV files, regardless of file name. With
``lines_table``, it is instead the path to a table of their lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    repeat,
    size,
    when,
)

from modelwatch.columns import (
    DEFAULT_MODEL,
    FEATURES,
    MODEL,
    PREDICTION,
    PROBABILITY,
    VERSION,
)
from modelwatch.filesystem import exists
from modelwatch.operators import uploads as files
from modelwatch.operators.forests import (
    StoredForests,
    score_with_serving_versions,
    serving_versions,
)
from modelwatch.operators.quality import feature_error
from modelwatch.operators.uploads import (
    FEATURE_HEADERS,
    LABEL_HEADER,
    LINE_COLUMNS,
    Uploads,
)
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.sources.schemas import FORESTS, REGISTRY
from modelwatch.sources.sinks import (
    publish_csv_lines,
    publish_json,
    publish_quarantine,
    write_json,
    write_parquet,
)
from modelwatch.sources.tables import read_table
from modelwatch.sources.uploads import read_uploads

STORES = ("datastore", "local")


@frees_scratch
def run_upload_import(
    spark: SparkSession, uploads: str, output: str, lines_table: bool = False
) -> DataFrame:
    """Load uploads into a single typed ``transactions`` table and write malformed lines to ``quarantine``."""
    batch = Uploads(read_uploads(spark, uploads, lines_table=lines_table))
    write_parquet(
        batch.body.filter("is_broken").select(*LINE_COLUMNS), output, "quarantine"
    )
    parsed_df = batch.records.select("file_id", *files.transaction_columns())
    return write_parquet(parsed_df, output, "transactions")


@frees_scratch
def run_upload_validation(
    spark: SparkSession,
    uploads: str,
    output: str,
    strict: bool = False,
    lines_table: bool = False,
) -> DataFrame:
    """Check uploads for required columns, malformed lines and missing values before training.

    Writes ``validation`` (one result per file) and ``warnings`` (missing value counts per column).
    With ``strict``, a file that lacks a required column fails the job before anything is written.
    """
    batch = Uploads(read_uploads(spark, uploads, lines_table=lines_table))
    validation_results = files.validate_files(batch, strict=strict)
    missing_counts = files.infer_column_types(batch).filter(col("missing_cells") > 0)
    write_json(
        missing_counts.select("file_id", "column_name", "missing_cells"),
        output,
        "warnings",
    )
    return write_json(validation_results, output, "validation")


@frees_scratch
def run_source_resolution(
    spark: SparkSession,
    locations: list[str],
    output: str,
    stores: tuple[str, ...] = STORES,
    lines_table: bool = False,
) -> DataFrame:
    """Load each named dataset from the first location, and first store within it, whose latest copy is valid.

    The format is inferred from the extension, and only ``.csv`` is supported. Writes ``loaded`` (each
    dataset as CSV with its own header), ``sources`` (the selected source and ``data_set_id`` per name)
    and ``skipped`` (the reason each skipped copy was rejected). Returns the selected sources.
    """
    sources, loaded = resolve_sources(spark, locations, output, stores, lines_table)
    publish_data_sets(loaded.records, loaded.files, output, "loaded")
    return sources.drop("location", "data_set_id")


def resolve_sources(
    spark: SparkSession,
    locations: Sequence[str],
    output: str,
    stores: Sequence[str],
    lines_table: bool,
) -> tuple[DataFrame, Uploads]:
    """Write ``sources`` and ``skipped``, and return the selected sources and their loaded files."""
    existing_paths = [path for path in locations if exists(spark, path)]
    if not existing_paths:
        raise FileNotFoundError(f"nothing found at {' or '.join(locations)}")
    batches = [
        Uploads(read_uploads(spark, path, lines_table=lines_table))
        for path in existing_paths
    ]
    attempts = materialize(files.source_attempts(batches, stores))
    path = get(lit(existing_paths), col("location"))
    write_json(
        files.skipped_sources(attempts).withColumn("location", path), output, "skipped"
    )
    sources = materialize(files.first_usable_sources(batches, attempts))
    source_metadata = sources.withColumns(
        {"location": path, "data_set_id": files.data_set_id()}
    )
    return write_json(source_metadata, output, "sources"), files.load_sources(
        batches, sources
    )


def publish_data_sets(
    records: DataFrame, headers: DataFrame, output: str, name: str
) -> None:
    """Write each file's header and unmodified records to a ``data_set=<file_id>`` partition folder."""
    header_lines = headers.select(col("file_id").alias("data_set_id"), "header_text")
    publish_csv_lines(
        records.select("file_id", "line_no", "line_text"), header_lines, output, name
    )


@frees_scratch
def run_upload_inference(
    spark: SparkSession,
    uploads: str,
    registry: str,
    forests: str,
    output: str,
    model_name: str = DEFAULT_MODEL,
    lines_table: bool = False,
) -> DataFrame:
    """Score each upload with its model's champion or local forest, resolving columns by header name.

    ``model_name`` is the default for files whose folder does not specify a model. Files missing a feature
    column are rejected. Writes ``predictions`` (original columns plus scores), ``quarantine`` and
    ``summaries`` per file; rescoring a file overwrites its outputs. Returns the summaries.
    """
    batch = Uploads(read_uploads(spark, uploads, model_name, lines_table=lines_table))
    return score_uploads(batch, registry, forests, output).drop("file_name", MODEL)


def score_uploads(
    batch: Uploads,
    registry: str,
    forests: str,
    output: str,
    appended_cols: Sequence[str] = (PREDICTION, PROBABILITY),
) -> DataFrame:
    """Score uploads as in ``run_upload_inference``, writing ``appended_cols`` after the original columns."""
    spark = batch.lines.sparkSession
    stored_forests = StoredForests(read_table(spark, forests, FORESTS))
    serving = LookupTable(
        serving_versions(read_table(spark, registry, REGISTRY), stored_forests)
    )
    lines = materialize(_score_lines(batch, serving, stored_forests))

    status = (
        when(size(files.missing_headers(FEATURE_HEADERS)) > 0, "missing_columns")
        .when(col(VERSION).isNull(), "no_model")
        .otherwise("scored")
    )
    file_stats = batch.per_file(
        *files.line_counts(),
        count(PREDICTION).alias("scored_rows"),
        count_if(col(PREDICTION) == 1).alias("fraud_predictions"),
        rows=lines,
    )
    summaries = materialize(
        serving.attach(file_stats, [MODEL], "left").select(
            "file_id",
            "file_name",
            MODEL,
            status.alias("status"),
            when(status == "scored", col(VERSION)).alias(VERSION),
            "records",
            "scored_rows",
            "fraud_predictions",
            array_contains("header", LABEL_HEADER).alias("has_ground_truth"),
        )
    )

    scored_text = concat_ws(",", concat("line_text", "padding"), *appended_cols)
    header_text = concat_ws(",", "header_text", *map(lit, appended_cols))
    publish_csv_lines(
        lines.filter(col("reason").isNull()).select("file_id", "line_no", scored_text),
        batch.files.select("file_id", header_text),
        output,
        "predictions",
    )
    rejected_df = lines.filter(col("reason").isNotNull()).select(
        *LINE_COLUMNS, "reason"
    )
    publish_quarantine(rejected_df, summaries.select("file_id"), output)
    publish_json(summaries, output, "summaries", "file_id")
    return summaries


def _score_lines(
    batch: Uploads, serving: LookupTable, forests: StoredForests
) -> DataFrame:
    """Return each line with its scores or a rejection ``reason``, plus comma padding to the header width."""
    padding = repeat(lit(","), size("header") - size("fields")).alias("padding")
    validated_df = files.check_lines(batch).select(
        *LINE_COLUMNS, MODEL, "is_broken", "reason", padding, *FEATURES
    )
    reason = coalesce(
        "reason",
        when(col(VERSION).isNull(), "no_model"),
        feature_error(),
        when(col(PREDICTION).isNull(), "damaged_forest"),
    )
    scores = {
        name: when(reason.isNull(), col(name)) for name in (PREDICTION, PROBABILITY)
    }
    scored = score_with_serving_versions(validated_df, serving, forests)
    return scored.withColumns({"reason": reason, **scores}).drop(*FEATURES)
