"""Parse and validate uploaded CSV files, stored as a table of lines with one header per file.

After the header, empty lines are skipped, a line with more fields than the header is malformed
(``is_broken``), and any other line is a *record*. Cells map to columns by header name, never by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    col,
    count,
    count_if,
    element_at,
    exists,
    expr,
    get,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from modelwatch.columns import FEATURES, LABEL, MODEL, UPLOAD_HEADERS
from modelwatch.functions.csv_text import is_present, split_fields
from modelwatch.functions.values import (
    parse_integer,
    as_number,
    prevent_filter_pushdown,
    is_binary,
    stable_id,
)
from modelwatch.operators.distributions import compare_features
from modelwatch.operators.splits import holdout_size, split_rows
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.settings import SplitSettings
from modelwatch.sources.schemas import TRAIN

FEATURE_HEADERS = tuple(UPLOAD_HEADERS[name] for name in FEATURES)
LABEL_HEADER = UPLOAD_HEADERS[LABEL]
# Columns that identify a record and are never used as model inputs.
ID_HEADERS = (UPLOAD_HEADERS["txn_id"], UPLOAD_HEADERS["time_s"])
# Columns needed to trace a quarantined line back to its source.
LINE_COLUMNS = ("file_id", "file_name", "line_no", "line_text")

# A target with more distinct values than this is not treated as categorical.
MAX_CLASSES = 10


class Uploads:
    """The files in a table of upload lines, with their headers parsed once."""

    def __init__(self, lines: DataFrame) -> None:
        self.lines = lines

    @property
    def files(self) -> DataFrame:
        """One row per file, with its attributes, ``header_text``, and the ``header`` array of column names."""
        first_lines_df = self.lines.filter(col("line_no") == 1).drop("line_no")
        headers_df = first_lines_df.withColumnRenamed("line_text", "header_text")
        return headers_df.withColumn("header", split_fields(col("header_text")))

    @cached_property
    def body(self) -> DataFrame:
        """The non-empty lines after the header, with ``fields``, ``header`` and ``is_broken`` columns.

        ``places`` holds the field index of each transaction column, or -1 if the file lacks it.
        """
        expected_headers = lit(list(UPLOAD_HEADERS.values()))
        indices = transform(
            expected_headers,
            lambda name: array_position("header", name).cast("int") - 1,
        )
        header_lookup = LookupTable(
            self.files.select("file_id", "header", indices.alias("places"))
        )
        data_lines_df = self.lines.filter(
            (col("line_no") > 1) & (col("line_text") != "")
        )
        fields = prevent_filter_pushdown(split_fields(col("line_text")))
        parsed_df = header_lookup.attach(data_lines_df, ["file_id"]).withColumn(
            "fields", fields
        )
        return parsed_df.withColumn("is_broken", size("fields") > size("header"))

    @property
    def records(self) -> DataFrame:
        return self.body.filter(~col("is_broken"))

    def per_file(self, *aggregates: Column, rows: DataFrame | None = None) -> DataFrame:
        """Join ``files`` to per-file aggregates of ``rows`` (default: ``body``). Files with no rows get 0."""
        counts_df = (
            (self.body if rows is None else rows).groupBy("file_id").agg(*aggregates)
        )
        return self.files.join(counts_df, "file_id", "left").fillna(
            0, counts_df.columns
        )


def missing_headers(required: Sequence[str]) -> Column:
    """Return the required column names that are missing from ``header``, in the given order."""
    return array_except(lit(list(required)), "header")


def transaction_columns(names: Sequence[str] = tuple(UPLOAD_HEADERS)) -> list[Column]:
    """Parse a record's cells into typed transaction columns; null if absent, missing or invalid."""
    columns = []
    for name in names:
        cell = get("fields", col("places")[list(UPLOAD_HEADERS).index(name)])
        data_type = TRAIN.columns[name]
        value = (
            as_number(cell) if data_type == "double" else parse_integer(cell, data_type)
        )
        columns.append(value.alias(name))
    return columns


def numeric_cell(column_name: str | Column) -> Column:
    """Parse a record's cell in the named column as a number; null if absent, missing or invalid."""
    return as_number(
        get("fields", array_position("header", column_name).cast("int") - 1)
    )


def header_indices(names: Column, header: Column | str = "header") -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if absent."""
    return transform(names, lambda name: array_position(header, name).cast("int") - 1)


def numeric_cells_at(indices: Column | str) -> Column:
    """Parse a record's cells at the given ``header_indices`` as numbers; null if absent, missing or invalid."""
    return transform(indices, lambda index: as_number(get("fields", index)))


def has_nulls(values: Column | str) -> Column:
    return exists(values, lambda value: value.isNull())


def label_cell(column_name: str | Column) -> Column:
    """Parse a record's cell in the named column as 0 or 1, in any numeric format; null otherwise."""
    value = numeric_cell(column_name)
    return when(value == 0, 0).when(value == 1, 1)


def missing_cell_count() -> Column:
    """Return an aggregate that counts ``missing_cells`` in a file's body, ignoring malformed lines."""
    missing_count = size("header") - size(F.filter("fields", is_present))
    return F.sum(when(~col("is_broken"), missing_count)).alias("missing_cells")


def line_counts() -> list[Column]:
    """Return aggregates that count the ``records`` and ``broken_lines`` in a file's body."""
    is_broken = col("is_broken")
    return [
        count_if(~is_broken).alias("records"),
        count_if(is_broken).alias("broken_lines"),
    ]


def check_lines(uploads: Uploads) -> DataFrame:
    """Return the body with typed columns and a rejection ``reason`` for lines that cannot be scored."""
    feature_indices = F.slice(
        "places", list(UPLOAD_HEADERS).index(FEATURES[0]) + 1, len(FEATURES)
    )
    has_all_features = expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))
    reason = (
        when(array_min(feature_indices) < 0, "missing_columns")
        .when(col("is_broken"), "broken_line")
        .when(~has_all_features, "unusable_features")
    )
    return uploads.body.select("*", *transaction_columns()).withColumn("reason", reason)


def validate_files(
    uploads: Uploads,
    required: Sequence[str] = (*FEATURE_HEADERS, LABEL_HEADER),
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the validation status of each file.

    Absent columns and malformed lines are errors; missing cells are warnings. With ``strict``, an
    absent column in any file raises ``ValueError`` instead.
    """
    absent_cols = array_join(missing_headers(required), ",")
    if strict:
        invalid_file = (
            uploads.files.select("file_name", absent_cols)
            .filter(absent_cols != "")
            .first()
        )
        if invalid_file:
            raise ValueError("{} lacks required columns: {}".format(*invalid_file))
    counts_df = uploads.per_file(*line_counts(), missing_cell_count())
    status = (
        when((absent_cols != "") | (col("broken_lines") > 0), "error")
        .when(col("missing_cells") > 0, "warning")
        .otherwise("passed")
    )
    return counts_df.select(
        "file_id",
        size("header").cast("long").alias("column_count"),
        "records",
        "broken_lines",
        "missing_cells",
        absent_cols.alias("absent_columns"),
        status.alias("status"),
    )


def infer_column_types(uploads: Uploads, **metrics: Column) -> DataFrame:
    """Infer a type that fits all of each column's cells, and count its missing and non-numeric cells.

    Like a float array, 'double' allows missing values; 'bigint' does not. Additional numeric ``metrics``
    are aggregates over the ``cell`` column. They are computed in the same scan, with nulls replaced by 0.
    """
    cell = col("cell")
    cells_df = uploads.records.select(
        "file_id", posexplode("fields").alias("place", "cell")
    )
    counts_df = cells_df.groupBy("file_id", "place").agg(
        count("*").alias("cells"),
        count_if(is_present(cell)).alias("present"),
        count(as_number(cell)).alias("numbers"),
        count(parse_integer(cell)).alias("integers"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    columns_df = uploads.files.select(
        "file_id", posexplode("header").alias("place", "column_name")
    )
    # Every record has a first cell, so the maximum cell count across columns is the record count.
    record_count = F.max("cells").over(Window.partitionBy("file_id"))
    text_cell_count = col("present") - col("numbers")
    inferred_type = (
        when((record_count == 0) | (text_cell_count > 0), "string")
        .when(col("integers") == record_count, "bigint")
        .otherwise("double")
    )
    return (
        columns_df.join(counts_df, ["file_id", "place"], "left")
        .fillna(0)
        .select(
            "file_id",
            "column_name",
            (col("place") + 1).cast("long").alias("column_no"),
            (record_count - col("present")).alias("missing_cells"),
            text_cell_count.alias("text_cells"),
            inferred_type.alias("inferred_type"),
            *metrics,
        )
    )


def source_attempts(locations: Sequence[Uploads], stores: Sequence[str]) -> DataFrame:
    """Return the latest copy per file name, store and location, with a ``problem`` if it is unusable.

    ``attempt`` gives the fallback order: by location, then by store.
    """
    candidate_dfs = (
        _latest_copies(uploads, stores).withColumn("location", lit(location_idx))
        for location_idx, uploads in enumerate(locations)
    )
    attempt = col("location") * len(stores) + array_position(
        lit(list(stores)), col("store")
    )
    return reduce(DataFrame.union, candidate_dfs).withColumn("attempt", attempt)


def skipped_sources(attempts_df: DataFrame) -> DataFrame:
    """Return each file's failed ``source_attempts`` before its first success, or all if none succeeded."""
    first_success = F.min(when(col("problem").isNull(), col("attempt")))
    annotated_df = attempts_df.withColumn(
        "_loaded", first_success.over(Window.partitionBy("file_name"))
    )
    is_skipped = col("_loaded").isNull() | (col("attempt") < col("_loaded"))
    return annotated_df.filter(is_skipped).drop("_loaded", "records")


def first_usable_sources(
    locations: Sequence[Uploads], attempts_df: DataFrame
) -> DataFrame:
    """Return each file name's load status and the first of its ``source_attempts`` to succeed, if any."""
    names_df = reduce(
        DataFrame.union, (uploads.files.select("file_name") for uploads in locations)
    )
    copy_counts_df = names_df.groupBy("file_name").agg(count("*").alias("copies"))
    first_source = min_by(
        struct("file_id", "store", "records", "location"), "attempt"
    ).alias("source")
    selected_df = (
        attempts_df.filter(col("problem").isNull())
        .groupBy("file_name")
        .agg(first_source)
    )
    status = (
        when(~_is_csv(), "unsupported_format")
        .when(col("source").isNull(), "unreadable")
        .otherwise("loaded")
    )
    joined_df = copy_counts_df.join(selected_df, "file_name", "left")
    return joined_df.select("file_name", "copies", status.alias("status"), "source.*")


def data_set_id() -> Column:
    """Derive a dataset ID from the file name, so it is the same whichever copy is loaded."""
    return stable_id("file_name")


def load_sources(locations: Sequence[Uploads], sources_df: DataFrame) -> Uploads:
    """Load the files selected by ``first_usable_sources``, replacing ``file_id`` with ``data_set_id``."""
    selected_dfs = (
        lookup_join(
            uploads.lines,
            sources_df.filter(col("location") == location_idx).select("file_id"),
            ["file_id"],
            "left_semi",
        )
        for location_idx, uploads in enumerate(locations)
    )
    return Uploads(
        reduce(DataFrame.unionByName, selected_dfs).withColumn("file_id", data_set_id())
    )


def inference_features(uploads: Uploads) -> DataFrame:
    """Return each file's candidate input columns and the number of labelled records for evaluation.

    ID, time and label are never inputs. ``unknown_columns`` lists the inputs that are not known features.
    """
    non_feature_headers = [
        header for name, header in UPLOAD_HEADERS.items() if name not in FEATURES
    ]
    input_cols = array_except("header", lit(non_feature_headers))
    labels_df = uploads.records.select("file_id", *transaction_columns([LABEL]))
    counts_df = uploads.per_file(
        count("*").alias("records"),
        count_if(is_binary(LABEL)).alias("labelled"),
        rows=labels_df,
    )
    return counts_df.select(
        "file_id",
        array_join(input_cols, ",").alias("input_columns"),
        array_join(array_except(input_cols, lit(list(FEATURE_HEADERS))), ",").alias(
            "unknown_columns"
        ),
        array_contains("header", LABEL_HEADER).alias("has_ground_truth"),
        "records",
        col("labelled").alias("labelled_records"),
    )


def target_column() -> Column:
    """Return the name of a file's target: the label column if present, otherwise the last column."""
    has_label = array_contains("header", LABEL_HEADER)
    return when(has_label, LABEL_HEADER).otherwise(element_at("header", -1))


def input_names() -> Column:
    """Return the column names in ``header``, excluding ID, time and the ``target_column``."""
    return F.filter("header", _is_input)


def features_and_target(uploads: Uploads, *passthrough_cols: str) -> DataFrame:
    """Select each record's target, its ``input_names`` values as ``features``, and any passthrough columns."""
    target = col("target_column")
    indices = array_compact(
        transform("header", lambda name, index: when(_is_input(name), index))
    )
    return uploads.records.withColumn("target_column", target_column()).select(
        "file_id",
        "line_no",
        target,
        numeric_cell(target).alias("target_value"),
        numeric_cells_at(indices).alias("features"),
        *passthrough_cols,
    )


def plan_splits(
    uploads: Uploads, examples_df: DataFrame, settings: SplitSettings
) -> DataFrame:
    """Choose a stratified or random split for each file and check that it has enough examples."""
    class_counts_df = examples_df.groupBy("file_id", "target_value").agg(
        count("*").alias("size")
    )
    counts_df = uploads.per_file(
        F.sum("size").alias("row_count"),
        count("*").alias("classes"),
        F.min("size").alias("smallest"),
        rows=class_counts_df,
    )
    row_count = col("row_count")
    test_count = holdout_size("row_count", settings.test_share)
    stratify = col("classes") <= MAX_CLASSES
    too_few_rows = (col("smallest") < 2) | (
        least(test_count, row_count - test_count) < col("classes")
    )
    return counts_df.select(
        "file_id",
        target_column().alias("target_column"),
        row_count,
        when(stratify, "stratified").otherwise("random").alias("split_method"),
        when((row_count < 2) | (stratify & too_few_rows), "failed")
        .otherwise("prepared")
        .alias("status"),
    )


def split_as_planned(
    examples_df: DataFrame, plans_df: DataFrame, settings: SplitSettings
) -> DataFrame:
    """Add ``split`` to the examples of every file that ``plan_splits`` found large enough."""
    methods_df = plans_df.filter(col("status") == "prepared").select(
        "file_id", "split_method"
    )
    stratum = when(col("split_method") == "stratified", col("target_value")).otherwise(
        0.0
    )
    planned_df = lookup_join(examples_df, methods_df, ["file_id"]).withColumn(
        "stratum", stratum
    )
    split_df = split_rows(
        planned_df,
        settings,
        by=["file_id"],
        stratify="stratum",
        unique_key=["file_id", "line_no"],
    )
    return split_df.select(*examples_df.columns, "split")


def compare_with_baseline(uploads: Uploads, baseline_df: DataFrame) -> DataFrame:
    """Run ``compare_features`` on the features that each file shares with its model's baseline.

    ``common_no`` numbers a file's shared features in the baseline's order.
    """
    features = [name for name in FEATURES if name in baseline_df.columns]
    features_df = uploads.records.select(
        MODEL, "file_id", *transaction_columns(features)
    )
    comparison_df = compare_features(
        baseline_df, features_df, [MODEL], ["file_id"], features
    )
    shared_cols = array_intersect(
        lit([UPLOAD_HEADERS[name] for name in features]), "header"
    )
    shared_df = uploads.files.select(
        "file_id", transform(shared_cols, lambda n: lower(n)).alias("shared")
    )
    common_no = array_position("shared", col("feature"))
    return (
        comparison_df.join(shared_df, "file_id")
        .withColumn("common_no", common_no)
        .drop("shared")
    )


def _latest_copies(uploads: Uploads, stores: Sequence[str]) -> DataFrame:
    latest_df = (
        uploads.files.filter(col("store").isin(*stores))
        .groupBy("file_name", "store")
        .agg(F.max("file_id").alias("file_id"))
    )
    candidates = Uploads(
        lookup_join(
            uploads.lines, latest_df.select("file_id"), ["file_id"], "left_semi"
        )
    )
    problem = (
        when(~_is_csv(), "unsupported_format")
        .when(col("header_text") == "", "empty_header")
        .when(col("broken_lines") > 0, "broken_lines")
    )
    return candidates.per_file(
        *line_counts(), rows=candidates.body.filter(_is_csv())
    ).select("file_name", "store", "file_id", "records", problem.alias("problem"))


def _is_input(name: Column) -> Column:
    return ~name.isin(*ID_HEADERS) & (name != col("target_column"))


def _is_csv() -> Column:
    return col("file_name").endswith(".csv")
