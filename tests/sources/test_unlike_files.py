"""No file changes how another is read. The damaged files and lines here are made up for the tests."""

import csv
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from modelwatch.columns import resolve_column_names
from modelwatch.sources import listing, parquet_files
from modelwatch.sources.batches import read_batches
from modelwatch.sources.listing import list_files
from modelwatch.sources.schemas import Table
from modelwatch.sources.tables import read_table
from tests.building import NAN, write_text_file, write_parquet_file
from tests.comparing import collect_sorted

COLUMNS = {"txn_id": "bigint", "amount": "double", "is_fraud": "int"}
PAYMENTS = Table("payments", COLUMNS, optional=("is_fraud",))
NOON = datetime(2025, 3, 9, 12)


@pytest.mark.parametrize(
    ("names", "columns"),
    [
        (
            ["ID", "AMOUNT", "Is_Fraud", "Note"],
            ["txn_id", "amount", "is_fraud", "Note"],
        ),
        (["IS_FRAUD", "Class", "is_fraud"], ["IS_FRAUD_", "Class", "is_fraud"]),
        (["Amount", "amount", "class"], ["Amount_", "amount", "class"]),
        (["", "note", "Note", "note", ""], ["", "note", "Note_", "note__", ""]),
    ],
)
def test_names_resolve_by_precedence_without_dropping_columns(names, columns):
    assert resolve_column_names(names, list(COLUMNS)) == columns


@pytest.mark.parametrize("names", ["abcd", "dcba"])
def test_parquet_schemas_merge_in_any_order_and_keep_all_columns(
    spark, tmp_path, names
):
    file_contents = [
        {
            "txn_id": [1],
            "amount": [1.5],
            "is_fraud": pa.array([1], pa.int32()),
            "note": ["x"],
            "n": [2**40],
        },
        {
            "txn_id": pa.array([2], pa.uint8()),
            "Amount": pa.array([0.25], pa.float32()),
            "is_fraud": [0],
        },
        {
            "txn_id": [3, 4, 5],
            "amount": [3, 4, 5],
            "is_fraud": [1.0, 0.5, NAN],
            "Note": [7, 8, None],
        },
        {
            "ID": [6],
            "amount": [Decimal("6.50")],
            "Class": [True],
            "n": pa.array([1], pa.int16()),
        },
    ]
    for name, columns in zip(names, file_contents):
        write_parquet_file(
            tmp_path / f"day={len(columns)}" / f"{name} [1].parquet", columns
        )
    df = read_table(spark, str(tmp_path), PAYMENTS)
    assert df.dtypes[:3] == list(COLUMNS.items())
    assert collect_sorted(df, *COLUMNS, "note", "n", "day") == [
        (1, 1.5, 1, "x", 2**40, 5),
        (2, 0.25, 0, None, None, 3),
        (3, 3.0, 1, "7", None, 4),
        (4, 4.0, None, "8", None, 4),
        (5, 5.0, None, None, None, 4),
        (6, 6.5, 1, None, 1, 4),
    ]


def test_files_share_scan_unless_types_conflict(spark, tmp_path):
    for i in range(12):
        label = pa.array([1], pa.int32() if i % 2 else pa.int64())
        write_parquet_file(
            tmp_path / f"{i}.parquet", {f"extra_{i}": ["x"], "is_fraud": label}
        )
    footers = parquet_files.read_footers(list_files(spark, [str(tmp_path)]))
    assert [
        len(group.patterns) for group in parquet_files.group_files_by_schema(footers)
    ] == [6, 6]


def test_reads_nanosecond_timestamps_and_null_type_columns(spark, tmp_path):
    extra_columns = {"at": pa.array([NOON], pa.timestamp("ns")), "blank": pa.nulls(1)}
    file = write_parquet_file(
        tmp_path / "a.parquet", {"txn_id": [1], "amount": [1.0], **extra_columns}
    )
    assert collect_sorted(read_table(spark, file, PAYMENTS), "at", "blank") == [
        (NOON, None)
    ]


@pytest.mark.parametrize("tasks_reach_the_files", [True, False])
def test_reads_hidden_parquet_files(
    spark, tmp_path, monkeypatch, tasks_reach_the_files
):
    if not tasks_reach_the_files:
        monkeypatch.setattr(
            parquet_files, "read_footer", lambda _: {"kind": "unreached"}
        )
        monkeypatch.setattr(listing, "copy", lambda *_: False)
    for name, amount in (("a", 1), ("b", 2.5), ("_c d%", 3)):
        write_parquet_file(
            tmp_path / "day=1" / f"{name}.parquet", {"txn_id": [1], "amount": [amount]}
        )
    write_text_file(tmp_path / "_notes.csv", "of another format")
    assert collect_sorted(
        read_table(spark, str(tmp_path), PAYMENTS), "amount", "day"
    ) == [(1, 1), (2.5, 1), (3, 1)]


@pytest.mark.parametrize("variant", ["a.csv", "z.csv", "_a.csv"])
def test_header_case_mismatch_across_files_preserves_columns(spark, tmp_path, variant):
    write_text_file(tmp_path / "m.csv", "ID,Amount,Class,Note", "1,1.5,1,x")
    write_text_file(
        tmp_path / variant, "Is_Fraud,AMOUNT,TXN_ID,NOTE,note", "0,2.5,2,y,z"
    )
    df = read_table(spark, str(tmp_path), PAYMENTS)
    assert collect_sorted(df) == [(1, 1.5, 1, "x", None), (2, 2.5, 0, "y", "z")]


def test_reads_hidden_file_by_explicit_path(spark, tmp_path):
    assert (
        read_table(
            spark, write_text_file(tmp_path / "_a.csv", "ID,Amount", "1,2"), PAYMENTS
        ).count()
        == 1
    )


def test_repeated_header_is_treated_as_malformed_record(spark, tmp_path):
    file = write_text_file(
        tmp_path / "a.csv", "ID,Amount", "1,2", "ID,Amount", "ID,3", "ID,Amount"
    )
    with_malformed_df = read_table(spark, file, PAYMENTS, keep_broken=True)
    assert collect_sorted(with_malformed_df, "amount", "broken_line") == [
        (2, None),
        (3, None),
        *[(None, "ID,Amount")] * 2,
    ]
    assert read_table(spark, file, PAYMENTS).count() == 2


def test_read_batches_detects_format_by_content_and_returns_lines(spark, tmp_path):
    write_text_file(tmp_path / "text.parquet", "PAR1,x", "1,2")
    columns = {
        "a.b": pa.array([0.5, None], pa.float32()),
        "Note": ['x,"y"\nz', None],
        "tags": [[1, 2], None],
    }
    write_parquet_file(tmp_path / "file_id=7" / "1.csv", columns)
    write_parquet_file(tmp_path / "file_id=7" / "2", {"tags": ["t"], "a.b": [3]})
    write_parquet_file(tmp_path / "_single", {"x": pa.array([None], pa.int8())})
    (tmp_path / "torn.parquet").write_bytes((tmp_path / "_single").read_bytes()[:40])

    result = read_batches(spark, str(tmp_path))
    assert collect_sorted(result.unreadable, "file_name") == [("torn.parquet",)]
    multipart_lines = [
        text
        for _, text in collect_sorted(
            result.lines.filter("file_id = 7"), "line_no", "line_text"
        )
    ]
    assert list(csv.reader(multipart_lines)) == [
        ["a.b", "Note", "tags"],
        ["0.5", 'x,"y"\\nz', "[1,2]"],
        ["", "", ""],
        ["3", "", "t"],
    ]
    assert collect_sorted(
        result.lines.filter("file_id != 7"), "file_name", "line_no", "line_text"
    ) == [
        ("_single", 1, "x"),
        ("_single", 2, '""'),
        ("text.parquet", 1, "PAR1,x"),
        ("text.parquet", 2, "1,2"),
    ]
