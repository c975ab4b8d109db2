"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns of it, as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows([tuple(row) for row in selected_df.collect()])


def read_json_documents(*path_parts: str) -> list[dict]:
    """Read the documents from all JSON Lines part files under a directory, without Spark."""
    files = sorted(Path(*path_parts).rglob("part-*"))
    lines = (
        line for file in files for line in file.read_text(encoding="utf-8").split("\n")
    )
    return [json.loads(line) for line in lines if line]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(
    result_df: DataFrame,
    sql: str,
    data_dir: str,
    tolerances: Mapping[str, float] | None = None,
) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert_rows(result_df, expected, tolerances)


def assert_rows(
    result_df: DataFrame,
    expected: Sequence[tuple],
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that rows match in any order. Doubles may differ by 1e-9, or by their column's tolerance."""
    actual = collect_sorted(result_df)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    column_names = result_df.columns
    for actual_row, expected_row in zip(actual, expected):
        for name, a, b in zip(column_names, actual_row, expected_row, strict=True):
            tolerance = (tolerances or {}).get(name, 1e-9)
            assert _values_match(
                a, b, tolerance
            ), f"{name}: {a!r} instead of {b!r} in {actual_row}"


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            a != a and b != b
        )
    return a == b


def _sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that rounding errors cannot misalign rows."""
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        cells = [
            row[i] for i in sorted(range(len(row)), key=lambda i: i in float_indices)
        ]
        sortable_cells = [
            repr(c) if isinstance(c, (list, dict, tuple)) else c for c in cells
        ]
        return [
            (0, 0) if c is None else (2, 0) if c != c else (1, c)
            for c in sortable_cells
        ]

    return sorted(rows, key=sort_key)
