"""Test data builders. All names, addresses and transactions are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelwatch.columns import CORE_METRICS, FEATURES
from modelwatch.sources.schemas import Table

NAN, INF = float("nan"), float("inf")
MONDAY = datetime(2025, 3, 3)


def at(hours: float = 0, days: int = 0) -> datetime:
    return MONDAY + timedelta(days=days, hours=hours)


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame with the given schema from tuples or dicts. Dicts may omit columns."""
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return spark.createDataFrame(_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def append_parquet_file(directory: Path, table: Table, rows: Iterable[Mapping]) -> str:
    """Add a Parquet file with a later modification time than the previous ones, and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"delivery-{file_index}.parquet"
    pq.write_table(_arrow_table(table.ddl, rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)
    return str(directory)


def write_text_file(path: Path, *lines: str) -> str:
    """Write lines to a text file to simulate an upload."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_parquet_file(path: Path, columns: Mapping[str, list | pa.Array]) -> str:
    """Write a Parquet file, inferring the schema from the values."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as output_file:
        pq.write_table(pa.table(dict(columns)), output_file)
    return str(path)


def write_csv_file(
    path: Path, columns: Mapping[str, str], rows: Iterable[Mapping]
) -> str:
    """Write rows as CSV. ``columns`` maps each header name to the row key that supplies its values."""
    return write_text_file(
        path,
        ",".join(columns),
        *(",".join(str(row[key]) for key in columns.values()) for row in rows),
    )


def make_txn(**values) -> dict:
    """Build a transaction compatible with all four transaction schemas. Features default to 0."""
    return {
        **dict.fromkeys(FEATURES, 0.0),
        "txn_id": 1,
        "batch_id": 1,
        "model_name": "cards",
        "model_version": "1",
        "txn_ts": at(),
        "received_at": at(days=1),
        "scored_at": at(days=1),
        **values,
    }


def make_separable_txns(
    count: int, signal: str = "v1", seed: int = 0, **values
) -> list[dict]:
    """Build transactions where every fourth is fraudulent, separable by a high ``signal`` and amount."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        features = {name: rng.gauss(0, 1) for name in FEATURES}
        is_fraud = int(index % 4 == 0)
        features[signal] = features[signal] / 10 + (2 if is_fraud else -2)
        features["amount"] += 20 * is_fraud
        rows.append(
            make_txn(**{**features, "txn_id": index, "is_fraud": is_fraud, **values})
        )
    return rows


def make_stump(
    model: str,
    version: str,
    left_frauds: int = 0,
    right_frauds: int = 10,
    tree: int = 0,
) -> list[dict]:
    """Build a decision stump that scores ``left_frauds / 10`` if v1 <= 0, else ``right_frauds / 10``."""
    tree_key = {"model_name": model, "model_version": version, "tree_no": tree}
    split = {"feature": "v1", "threshold": 0.0, "left_node": 1, "right_node": 2}
    return [
        {
            **tree_key,
            "node_no": 0,
            "n_samples": 20,
            "n_fraud": left_frauds + right_frauds,
            **split,
        },
        {**tree_key, "node_no": 1, "n_samples": 10, "n_fraud": left_frauds},
        {**tree_key, "node_no": 2, "n_samples": 10, "n_fraud": right_frauds},
    ]


def metrics(*values: float | None) -> dict:
    """Build the four core metrics from four values, or from one value shared by all."""
    return dict(zip(CORE_METRICS, values * (4 // len(values))))


def make_model_version(
    model: str,
    version_number: int,
    role: str = "champion",
    status: str = "production",
    **tags,
):
    string_tags = {
        name: str(value) for name, value in tags.items() if value is not None
    }
    return {
        "model_name": model,
        "version_no": version_number,
        "registered_at": at(days=-30),
        "tags": {"role": role, "status": status, **string_tags},
    }


def run(run_id: int, model: str, metric_values: dict | None, **values) -> dict:
    importances = [{"feature": name, "importance": 0.1} for name in FEATURES[:10]]
    return {
        "run_id": run_id,
        "model_name": model,
        "finished_at": at(hours=run_id),
        "metrics": metric_values,
        "importances": importances,
        **values,
    }


def make_metric_record(record_id: int, model: str, metric_values: dict) -> dict:
    return {
        "record_id": record_id,
        "recorded_at": at(days=-record_id),
        "model_name": model,
        "model_version": "1",
        "environment": "production",
        "metrics": metric_values,
    }


def make_approval_request(
    approval_id: str, challenger: int = 2, champion: int = 1, **values
) -> dict:
    return {
        "approval_id": approval_id,
        "model_name": "cards",
        "challenger_version": challenger,
        "champion_version": champion,
        "status": "pending",
        "created_at": at(),
        **values,
    }


def decision(
    decision_id: int,
    approval_id: str,
    decision_text: str | None,
    hours: float,
    **values,
) -> dict:
    return {
        "decision_id": decision_id,
        "approval_id": approval_id,
        "decision": decision_text,
        "approver_email": f"approver{decision_id}@bank.example",
        "decided_at": at(hours),
        **values,
    }


def _arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
