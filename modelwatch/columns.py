"""Column and metric names shared across the library."""

from __future__ import annotations

from collections.abc import Sequence

FEATURES = (*(f"v{number}" for number in range(1, 29)), "amount")
LABEL = "is_fraud"
PREDICTION = "prediction"
PROBABILITY = "fraud_probability"

MODEL = "model_name"
# Default model name for single-model jobs.
DEFAULT_MODEL = "card-fraud"
# Served versions are strings: a registry version number, or LOCAL_VERSION for the fallback model.
VERSION = "model_version"
LOCAL_VERSION = "local"

# Random value that assigns a row to a split and determines the row layout during training.
DRAW = "random_draw"
# Raw text of a malformed CSV line: a row with more fields than the header, or a repeated header.
BROKEN_LINE = "broken_line"

# Metrics used by promotion gates and voting, in evaluation order.
CORE_METRICS = ("accuracy", "precision", "recall", "f1_score")
ALL_METRICS = (*CORE_METRICS, "roc_auc")

# Maps transaction column names to their headers in uploaded CSV files.
UPLOAD_HEADERS = {
    "txn_id": "ID",
    "time_s": "Time",
    **{feature: feature.capitalize() for feature in FEATURES},
    LABEL: "Class",
}


def header_to_column_name(header: str) -> str:
    """Map an upload header to its transaction column name. Unknown headers are returned unchanged."""
    return next(
        (
            name
            for name, upload_header in UPLOAD_HEADERS.items()
            if upload_header == header
        ),
        header,
    )


def resolve_column_names(
    names: Sequence[str], schema_columns: Sequence[str]
) -> list[str]:
    """Resolve a file's column names against the schema, making them case-insensitively unique.

    Schema columns are matched by exact name, then by upload header, then case-insensitively. On a
    collision, the lower-priority match keeps its original name, with underscores appended until unique.
    """
    canonical_names = {column.lower(): column for column in schema_columns}

    def rank_match(index: int) -> tuple[int, int, str]:
        name = names[index]
        if name in schema_columns:
            return 0, index, name
        column = header_to_column_name(name)
        return (
            1 if column != name else 2,
            index,
            canonical_names.get(column.lower(), column),
        )

    resolved_names, used_names = list(names), set()
    for _, index, column in sorted(map(rank_match, range(len(names)))):
        if column.lower() in used_names:
            column = names[index]
        while column and column.lower() in used_names:
            column += "_"
        resolved_names[index] = column
        used_names.add(column.lower())
    return resolved_names
