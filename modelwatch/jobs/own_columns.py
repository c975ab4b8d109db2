"""Data preparation and training jobs for uploads with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    format_string,
    get,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
)

from modelwatch.columns import ALL_METRICS, DRAW, LABEL, LOCAL_VERSION, MODEL, VERSION
from modelwatch.functions.csv_text import join_fields
from modelwatch.functions.maps import entries_as_columns, struct_of
from modelwatch.functions.values import as_number, is_finite, stable_id
from modelwatch.jobs.fitting import fit_models
from modelwatch.jobs.uploads import STORES, publish_data_sets, resolve_sources
from modelwatch.operators import gates
from modelwatch.operators import uploads as files
from modelwatch.operators.splits import holdout_size, split_rows
from modelwatch.operators.uploads import ID_HEADERS, LABEL_HEADER, LINE_COLUMNS, Uploads
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import GatePolicy, ModelSettings, SplitSettings
from modelwatch.sources.sinks import publish_csv_lines, write_json, write_parquet
from modelwatch.sources.uploads import read_uploads

_SPLITS = ("train", "test")
_RECORD = ["file_id", "line_no"]
_OPENING_LINES = 10


@frees_scratch
def run_source_preparation(
    spark: SparkSession,
    locations: list[str],
    output: str,
    target: str = LABEL_HEADER,
    split: SplitSettings = SplitSettings(),
    stores: tuple[str, ...] = STORES,
    lines_table: bool = False,
) -> DataFrame:
    """Load each named data set as ``resolve-sources`` does, validate it, and create a stratified split.

    Records whose ``target`` is 0 or 1 are included, even if other values are missing. Splitting requires
    at least two records per class and two per split. Data sets are processed independently.

    In addition to ``sources`` and ``skipped``, writes ``train`` and ``test`` (CSV with each data set's
    original header), ``warnings`` (missing value counts per column), ``quarantine`` (records without a
    valid label) and ``result``. Returns one row per requested name.
    """
    sources, loaded = resolve_sources(spark, locations, output, stores, lines_table)
    file_names = loaded.files.select("file_id", "file_name")
    missing_counts = (
        files.infer_column_types(loaded)
        .filter(col("missing_cells") > 0)
        .join(file_names, "file_id")
    )
    write_json(
        missing_counts.select("file_name", "column_name", "missing_cells"),
        output,
        "warnings",
    )

    label = col(LABEL)
    has_target = array_contains("header", target)
    records = loaded.body.withColumn(LABEL, files.label_cell(target))
    write_parquet(
        records.filter(has_target & label.isNull())
        .select(*LINE_COLUMNS)
        .drop("file_id"),
        output,
        "quarantine",
    )

    class_counts = [
        count_if(label == value).alias(f"class_{value}") for value in (0, 1)
    ]
    file_stats = loaded.per_file(
        files.missing_cell_count(),
        count(label).alias("labelled"),
        *class_counts,
        rows=records,
    )
    test_size = holdout_size("labelled", split.test_share)
    min_count = least("class_0", "class_1", test_size, col("labelled") - test_size)
    outcome = (
        when(~has_target, "no_target")
        .when(min_count < 2, "too_few_rows")
        .otherwise("prepared")
    )
    feature_count = size(array_except("header", lit([*ID_HEADERS, target]))).cast(
        "long"
    )
    validated = materialize(
        file_stats.withColumns({"outcome": outcome, "feature_count": feature_count})
    )

    prepared = validated.filter(col("outcome") == "prepared")
    labelled = records.filter(label.isNotNull()).select(*_RECORD, "line_text", LABEL)
    examples = lookup_join(
        labelled, prepared.select("file_id"), ["file_id"], "left_semi"
    )
    splits = materialize(
        split_rows(examples, split, by=["file_id"], stratify=LABEL, unique_key=_RECORD)
    )
    split_filters = {name: col("split") == name for name in _SPLITS}
    for name, in_split in split_filters.items():
        publish_data_sets(splits.filter(in_split), prepared, output, name)

    split_sizes = splits.groupBy("file_id").agg(
        *(
            count_if(in_split).alias(f"{name}_size")
            for name, in_split in split_filters.items()
        ),
        *(
            count_if(in_split & (label == 1)).alias(f"{name}_frauds")
            for name, in_split in split_filters.items()
        ),
    )
    summary = validated.select("file_id", "outcome", "missing_cells", "feature_count")
    summary = summary.join(split_sizes, "file_id", "left").withColumnRenamed(
        "file_id", "data_set_id"
    )
    result = sources.join(summary, "data_set_id", "left")
    result = result.withColumn("status", coalesce("outcome", "status")).drop(
        "outcome", "copies"
    )
    return write_json(result, output, "result").drop("data_set_id", "store", "location")


@frees_scratch
def run_own_columns_training(
    spark: SparkSession,
    uploads: str,
    output: str,
    target: str | None = None,
    features: list[str] | None = None,
    policy: GatePolicy = GatePolicy(),
    model: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
    lines_table: bool = False,
) -> DataFrame:
    """Split the data, train a model and apply quality gates for each column layout in the uploads.

    Files with the same target and input columns, in any order, share a layout. By default, the target
    is a file's label column, falling back to its last column, and the inputs are all other columns
    except id and time. Inputs with no numeric values are excluded. A layout's target must contain only
    0 and 1, each at least twice. A failed layout does not stop the others.

    Writes ``train`` and ``test`` (CSV per layout), ``models``, ``quarantine`` and ``results`` (excluded
    columns, metrics, gates and feature importances). Returns one row per layout.
    Each forest is saved as the local version of model ``layout-<id>``, with its splits under the same name,
    so the own-columns evaluation, scoring and monitoring jobs can read these directories directly.
    """
    loaded = Uploads(read_uploads(spark, uploads, lines_table=lines_table))
    headers = materialize(_with_layout(loaded.files, target, features))
    layouts = materialize(_infer_numeric_features(loaded, headers))
    lines = materialize(_parse_examples(loaded, headers, layouts))
    write_parquet(
        lines.filter("reason IS NOT NULL").select(*LINE_COLUMNS, "reason"),
        output,
        "quarantine",
    )

    valid_rows = lines.filter("reason IS NULL")
    target_value = col("target_value")
    negative_count = count_if(target_value == 0)
    positive_count = count_if(target_value == 1)
    has_two_classes = (least(negative_count, positive_count) >= 2) & (
        negative_count + positive_count == count("*")
    )
    counts = valid_rows.groupBy("layout_id").agg(
        count("*").alias("usable_rows"), has_two_classes.alias("two_classes")
    )
    layouts = materialize(
        layouts.join(counts, "layout_id", "left").fillna({"usable_rows": 0})
    )
    trainable = layouts.filter(col("two_classes") & (size("features") > 0))

    labelled = valid_rows.select(
        "layout_id", *_RECORD, "values", target_value.try_cast("int").alias(LABEL)
    )
    examples = lookup_join(
        labelled, trainable.select("layout_id", "usable_rows"), ["layout_id"]
    )
    split_examples = split_rows(
        examples,
        split,
        by=["layout_id"],
        stratify=LABEL,
        unique_key=_RECORD,
        keep_draw=True,
    )
    model_name = format_string("layout-%d", "layout_id")
    splits = materialize(split_examples).withColumns(
        {"model": model_name, MODEL: model_name}
    )
    model_specs = trainable.withColumns(
        {"model": model_name, MODEL: model_name, VERSION: lit(LOCAL_VERSION)}
    )
    _publish_splits(splits, model_specs, output)

    fitted = fit_models(
        splits,
        LookupTable(model_specs.select("model", MODEL, VERSION, "features")),
        output,
        model,
    )
    results = fitted.results.withColumnRenamed("model", MODEL)
    evaluated = layouts.withColumn(MODEL, model_name).join(results, MODEL, "left")
    return write_json(
        evaluated.withColumns(_validation_columns(policy)).drop("two_classes"),
        output,
        "results",
    ).select(
        "target_column",
        array_join("inputs", ",").alias("input_columns"),
        size("features").cast("long").alias("feature_count"),
        "usable_rows",
        "status",
        "train_size",
        "test_size",
        *entries_as_columns("metrics", ALL_METRICS),
    )


def _with_layout(
    headers: DataFrame, target: str | None, features: list[str] | None
) -> DataFrame:
    target_column = lit(target) if target else files.target_column()
    candidates = (
        array_intersect("header", lit(features))
        if features
        else array_except("header", lit(list(ID_HEADERS)))
    )
    inputs = sort_array(array_remove(candidates, target_column))
    layouts = headers.select(
        "file_id",
        "header",
        target_column.alias("target_column"),
        inputs.alias("inputs"),
    )
    return layouts.withColumn("layout_id", stable_id("target_column", "inputs"))


def _infer_numeric_features(uploads: Uploads, headers: DataFrame) -> DataFrame:
    """Return each layout with its numeric inputs as ``features`` and the rest as ``left_out``.

    One numeric value is enough, so only inputs with none in the first lines are checked in the remaining lines.
    """
    columns = headers.select(
        "file_id", "layout_id", "inputs", posexplode("header").alias("place", "name")
    )
    columns = columns.filter(array_contains("inputs", col("name"))).drop("inputs")
    in_sample = col("line_no") <= _OPENING_LINES
    numeric_in_sample = materialize(
        _find_numeric_columns(uploads.records.filter(in_sample), columns)
    )
    unresolved = columns.join(numeric_in_sample, ["layout_id", "name"], "left_anti")
    numeric_columns = numeric_in_sample.union(
        _find_numeric_columns(uploads.records.filter(~in_sample), unresolved)
    )
    numeric_by_layout = numeric_columns.groupBy("layout_id").agg(
        collect_set("name").alias("numeric")
    )
    return (
        headers.select("layout_id", "target_column", "inputs")
        .distinct()
        .join(numeric_by_layout, "layout_id", "left")
        .withColumn("features", array_intersect("inputs", coalesce("numeric", array())))
        .withColumn("left_out", array_except("inputs", "features"))
        .drop("numeric")
    )


def _find_numeric_columns(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the layout ID and name of ``columns`` (keyed by file and position) with any numeric value."""
    positions = columns.groupBy("file_id").agg(collect_set("place").alias("wanted"))
    cells = lookup_join(records, positions, ["file_id"]).withColumn(
        "place", explode("wanted")
    )
    numeric_cells = cells.filter(as_number(get("fields", "place")).isNotNull()).select(
        "file_id", "place"
    )
    return (
        numeric_cells.distinct()
        .join(columns, ["file_id", "place"])
        .select("layout_id", "name")
        .distinct()
    )


def _parse_examples(
    uploads: Uploads, headers: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Parse each line into its layout's feature ``values`` and ``target_value``, with a ``reason`` if invalid."""
    positions = files.header_indices(col("features"))
    file_layouts = lookup_join(
        headers, layouts.select("layout_id", "features"), ["layout_id"]
    ).select("file_id", "layout_id", "target_column", positions.alias("feature_places"))
    reason = (
        when(col("is_broken"), "broken_line")
        .when(col("target_value").isNull(), "invalid_label")
        .when(
            ~forall("values", lambda value: is_finite(value)).eqNullSafe(True),
            "unusable_features",
        )
    )
    values = files.numeric_cells_at("feature_places")
    return (
        lookup_join(uploads.body, file_layouts, ["file_id"])
        .withColumns(
            {"values": values, "target_value": files.numeric_cell(col("target_column"))}
        )
        .select(
            *LINE_COLUMNS, "layout_id", "values", "target_value", reason.alias("reason")
        )
    )


def _publish_splits(splits: DataFrame, layouts: DataFrame, output: str) -> None:
    header = join_fields(array_append("features", col("target_column")))
    headers = layouts.select(MODEL, "layout_id", header)
    line_text = concat_ws(",", col("values").cast("array<string>"), LABEL)
    random_sort_key = pmod(DRAW, col("usable_rows")) + 1
    for name in _SPLITS:
        lines = splits.filter(col("split") == name).select(
            MODEL, "layout_id", random_sort_key, line_text
        )
        publish_csv_lines(lines, headers, output, name)


def _validation_columns(policy: GatePolicy) -> dict[str, Column]:
    metrics = col("metrics")
    gate_results = gates.gate_verdicts(metrics, col("importances"), policy)
    report_columns = {
        "train_size": col("usable_rows") - col("test_size"),
        "metric_checks": gates.metric_checks(metrics, policy),
        "gates": struct_of(gate_results),
    }
    status = (
        when(metrics.isNull(), "failed")
        .when(gate_results["status"] == "passed", "passed")
        .otherwise("gate_failed")
    )
    return {
        "status": status,
        **{
            name: when(metrics.isNotNull(), value)
            for name, value in report_columns.items()
        },
    }
