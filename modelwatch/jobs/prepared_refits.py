"""Jobs that split each uploaded data set into train and test sets and retrain from the saved splits."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    format_string,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from modelwatch.columns import ALL_METRICS, DEFAULT_MODEL, LABEL, MODEL, VERSION
from modelwatch.filesystem import join_path, exists
from modelwatch.functions.maps import entries_as_columns
from modelwatch.functions.values import as_ddl, prevent_filter_pushdown, stable_id
from modelwatch.jobs.fitting import fit_models
from modelwatch.jobs.refitting import content_digest, build_staging_records
from modelwatch.operators import uploads as files
from modelwatch.operators.history import with_record_ids
from modelwatch.operators.splits import with_random_draw
from modelwatch.operators.uploads import LINE_COLUMNS, Uploads
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import ModelSettings, SplitSettings
from modelwatch.sources.schemas import HISTORY
from modelwatch.sources.sinks import (
    publish_csv_lines,
    read_json_output,
    write_json,
    write_parquet,
)
from modelwatch.sources.tables import empty_table, read_or_empty, open_keyed_table
from modelwatch.sources.uploads import read_lines, read_uploads

log = logging.getLogger(__name__)

_SPLITS = ("train", "test")
_SIZE_COLUMNS = [f"{name}_size" for name in _SPLITS]
_EXAMPLE_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    "target_value": "double",
    "features": "array<double>",
    "split": "string",
}
_DATA_SET_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    MODEL: "string",
    "target_column": "string",
    "input_columns": "array<string>",
    "status": "string",
    **dict.fromkeys(_SIZE_COLUMNS, "bigint"),
}


@frees_scratch
def run_upload_split(
    spark: SparkSession,
    uploads: str,
    output: str,
    split: SplitSettings = SplitSettings(),
    model_name: str = DEFAULT_MODEL,
    lines_table: bool = False,
) -> DataFrame:
    """Split each upload for retraining: stratified for a low-cardinality target, otherwise at random.

    Writes ``sets`` (all examples, partitioned by split), ``csv`` (the same records in raw form, with each
    file's original header), ``quarantine`` (malformed lines and records without a numeric target)
    and ``result`` (including each file's ``input_columns``). The output directory is the input to
    ``prepared-refit``. Returns one row per file, with the sizes of its written splits.
    """
    loaded = Uploads(read_uploads(spark, uploads, model_name, lines_table=lines_table))
    no_target = files.numeric_cell(files.target_column()).isNull()
    reason = (
        when(col("is_broken"), "broken_line")
        .when(no_target, "invalid_label")
        .alias("reason")
    )
    write_parquet(
        loaded.body.select(*LINE_COLUMNS, reason).dropna(subset="reason"),
        output,
        "quarantine",
    )

    labelled = files.features_and_target(loaded, "line_text").filter(
        col("target_value").isNotNull()
    )
    examples = materialize(labelled.drop("target_column"))
    plans = materialize(
        files.plan_splits(loaded, examples, split).join(loaded.files, "file_id")
    )
    split_examples = materialize(files.split_as_planned(examples, plans, split))
    splits = write_parquet(
        split_examples.select(*_EXAMPLE_SCHEMA), output, "sets", ["split"]
    )
    headers = plans.filter(col("status") == "prepared").select("file_id", "header_text")
    for name in _SPLITS:
        lines = split_examples.filter(col("split") == name).select(
            "file_id", "line_no", "line_text"
        )
        publish_csv_lines(lines, headers, join_path(output, "csv"), name)

    summary = plans.withColumn("input_columns", files.input_names()).join(
        _sizes(splits), "file_id", "left"
    )
    result = write_json(
        summary.select(*_DATA_SET_SCHEMA, "row_count", "split_method"), output, "result"
    )
    return result.select(
        "file_id",
        "target_column",
        "row_count",
        "split_method",
        "status",
        *_SIZE_COLUMNS,
    )


@frees_scratch
def run_prepared_refit(
    spark: SparkSession,
    prepared: str,
    output: str,
    model: ModelSettings = ModelSettings(),
    history: str | None = None,
) -> DataFrame:
    """Train and evaluate one model per data set written by ``split-uploads``, in one shared sequence of jobs.

    Falls back to the CSV copies if a data set's Parquet data is corrupt or incomplete. Features are the
    inputs with at least one numeric value, and records missing any feature are excluded. Training requires
    at least one feature, target classes of exactly 0 and 1, and more valid records than the test set
    size. Data sets are processed independently, and reruns produce the same models.

    Writes ``models`` (each under version ``file-<id>`` with its feature list), ``quarantine`` and
    ``results``. Each successful fit upserts a 'retrained' record in 'staging' into the ``history`` table,
    which is initialized from the ``history`` argument. Returns one row per data set.
    """
    data_sets = read_json_output(
        spark, join_path(prepared, "result"), as_ddl(_DATA_SET_SCHEMA)
    )
    history_table = open_keyed_table(
        output, "history", HISTORY, read_or_empty(spark, history, HISTORY)
    )
    examples = _load_splits(prepared, data_sets.filter(col("status") == "prepared"))
    numeric_positions = LookupTable(_find_numeric_positions(examples))
    values = transform("places", lambda position: col("features")[position])
    records = numeric_positions.attach(examples, ["file_id"]).withColumn(
        "values", prevent_filter_pushdown(values)
    )
    invalid_rows = records.filter(files.has_nulls("values")).withColumn(
        "reason", lit("unusable_features")
    )
    write_parquet(invalid_rows.select(*_EXAMPLE_SCHEMA, "reason"), output, "quarantine")

    valid_rows = records.filter(~files.has_nulls("values"))
    model_key = format_string("file-%d", "file_id")
    validated = materialize(
        _validate_data_sets(data_sets, numeric_positions.rows, valid_rows).withColumn(
            "model", model_key
        )
    )
    trainable = validated.filter(col("problem").isNull())
    model_specs = LookupTable(
        trainable.select("model", MODEL, model_key.alias(VERSION), "features")
    )
    labelled = valid_rows.select(
        model_key.alias("model"),
        "split",
        "values",
        expr(f"int(target_value = 1) AS {LABEL}"),
    )
    # Random draws derive from row content, so the CSV copies give the same model despite different line numbers.
    with_draws = materialize(
        with_random_draw(
            model_specs.attach(labelled, ["model"], "left_semi"), model.seed
        )
    )
    fitted = fit_models(with_draws, model_specs, output, model).results.drop(
        "test_size"
    )

    status = (
        when(col("status") != "prepared", "preparation_failed")
        .when(col("metrics").isNull(), "training_failed")
        .otherwise("success")
    )
    run_id = stable_id("file_id", "features", "content", lit(str(model)))
    result_columns = {
        "status": status,
        "error": coalesce("problem", "error"),
        "run_id": run_id,
    }
    runs = materialize(
        validated.join(fitted, "model", "left").withColumns(result_columns)
    )
    history_table.upsert(
        with_record_ids(build_staging_records(runs), history_table.read())
    )
    return write_json(
        runs.drop("problem", "content", "model"), output, "results"
    ).select(
        "file_id",
        "target_column",
        "status",
        *_SIZE_COLUMNS,
        array_size("features").cast("long").alias("feature_count"),
        "usable_rows",
        *entries_as_columns("metrics", ALL_METRICS),
    )


def _sizes(examples: DataFrame) -> DataFrame:
    counts = (
        count_if(col("split") == name).alias(column)
        for name, column in zip(_SPLITS, _SIZE_COLUMNS)
    )
    return examples.groupBy("file_id").agg(*counts)


def _load_splits(prepared: str, expected: DataFrame) -> DataFrame:
    """Load each data set from the first copy (Parquet, then CSV) with the ``expected`` split sizes, if any."""
    spark = expected.sparkSession
    join_keys = ["file_id", *_SIZE_COLUMNS]

    def find_complete_files(
        examples: DataFrame, expected_sizes: DataFrame
    ) -> LookupTable:
        return LookupTable(
            _sizes(examples)
            .join(expected_sizes, join_keys, "left_semi")
            .select("file_id")
        )

    parquet_rows = empty_table(spark, _EXAMPLE_SCHEMA)
    if exists(spark, join_path(prepared, "sets")):
        reader = spark.read.schema(parquet_rows.schema).option(
            "ignoreCorruptFiles", True
        )
        parquet_rows = materialize(reader.parquet(join_path(prepared, "sets")))
    complete = find_complete_files(parquet_rows, expected)
    examples = complete.attach(parquet_rows, ["file_id"], "left_semi")
    incomplete = LookupTable(
        expected.select(*join_keys).join(complete.rows, "file_id", "left_anti")
    )
    if incomplete.count == 0:
        return examples

    log.warning("Reading %d data sets from their CSV copies", incomplete.count)
    csv_rows = materialize(
        DataFrame.union(
            *(_read_csv_split(prepared, name, incomplete) for name in _SPLITS)
        )
    )
    return examples.unionByName(
        find_complete_files(csv_rows, incomplete.rows).attach(
            csv_rows, ["file_id"], "left_semi"
        )
    )


def _read_csv_split(prepared: str, split: str, file_ids: LookupTable) -> DataFrame:
    spark = file_ids.rows.sparkSession
    split_dir = join_path(prepared, "csv", split)
    lines = read_lines(
        spark, [split_dir] if exists(spark, split_dir) else [], skip_damaged=True
    )
    records = files.features_and_target(
        Uploads(file_ids.attach(lines, ["file_id"], "left_semi"))
    )
    return (
        records.withColumn("split", lit(split))
        .select(*_EXAMPLE_SCHEMA)
        .dropna(subset="target_value")
    )


def _find_numeric_positions(examples: DataFrame) -> DataFrame:
    """Return the positions (``places``) of inputs with at least one numeric value, per data set."""
    non_null_positions = array_compact(
        transform("features", lambda value, position: when(value.isNotNull(), position))
    )
    exploded = examples.select(
        "file_id", explode_outer(non_null_positions).alias("place")
    )
    return (
        exploded.distinct()
        .groupBy("file_id")
        .agg(sort_array(collect_list("place")).alias("places"))
    )


def _validate_data_sets(
    data_sets: DataFrame, numeric_positions: DataFrame, valid_rows: DataFrame
) -> DataFrame:
    """Return each data set with its ``features``, ``usable_rows`` and any ``problem`` that prevents training."""
    negative_count, positive_count = (
        count_if(col("target_value") == label) for label in (0, 1)
    )
    counts = valid_rows.groupBy("file_id").agg(
        count("*").alias("usable_rows"),
        (
            (least(negative_count, positive_count) > 0)
            & (negative_count + positive_count == count("*"))
        ).alias("two_classes"),
        content_digest("split", "values", "target_value"),
    )
    file_stats = numeric_positions.join(counts, "file_id", "left").fillna(
        {"usable_rows": 0}
    )
    features = transform("places", lambda position: col("input_columns")[position])
    with_stats = data_sets.join(file_stats, "file_id", "left")
    return with_stats.withColumns({"features": features, "problem": _problem()}).drop(
        "places", "two_classes"
    )


def _problem() -> Column:
    return (
        when(col("status") != "prepared", "too few records to split")
        .when(col("places").isNull(), "neither copy of the sets is complete")
        .when(size("places") == 0, "no input holds a number")
        .when(col("usable_rows") <= col("test_size"), "too few usable records")
        .when(~col("two_classes"), "the usable targets are not exactly 0 and 1")
    )
