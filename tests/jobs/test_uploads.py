"""Jobs on folders of raw CSV files. The junk in these files is made up for the tests."""

import csv
from pathlib import Path

import pytest

from modelwatch.jobs import uploads as jobs
from modelwatch.operators.uploads import FEATURE_HEADERS
from modelwatch.sources.schemas import FORESTS, REGISTRY
from modelwatch.sources.uploads import read_uploads
from tests.building import (
    append_parquet_file,
    write_text_file,
    make_stump,
    make_model_version,
)
from tests.comparing import read_json_documents, collect_sorted
from tests.conftest import session_settings

HEADER = ",".join(FEATURE_HEADERS)
REMAINING_FIELDS = ",0" * 28


def test_preserves_line_numbers_across_input_splits_and_part_files(spark, tmp_path):
    source_lines = ["ID", *(str(n) if n % 9 else "" for n in range(2, 900))]
    write_text_file(tmp_path / "model_name=007" / "day export+1.csv", *source_lines)
    for part in (1, 2):
        write_text_file(
            tmp_path / "store=datastore" / "file_id=5" / f"{part}.csv",
            "ID",
            f"part {part}",
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines = read_uploads(spark, str(tmp_path), "cards")

    single_file_lines = collect_sorted(
        lines.filter("file_id != 5"), "line_no", "line_text"
    )
    assert single_file_lines == list(enumerate(source_lines, start=1))
    multipart_lines = collect_sorted(
        lines.filter("file_id = 5"), "line_no", "line_text"
    )
    assert multipart_lines == [(1, "ID"), (2, "part 1"), (3, "part 2")]
    assert collect_sorted(
        lines.filter("line_no = 1"), "model_name", "store", "file_name"
    ) == [
        ("007", "local", "day export+1.csv"),
        ("cards", "datastore", "1.csv"),
    ]
    with pytest.raises(FileNotFoundError):
        read_uploads(spark, str(tmp_path / "absent.csv"))


def test_import_maps_columns_by_header_per_file(spark, tmp_path, output):
    uploads_dir = tmp_path / "uploads"
    write_text_file(
        uploads_dir / "a.csv",
        'ID,Note,"Amount",Class',
        '1,"x, ""y""", 2.5e1 ,1',
        "2,short",
        "3,a,1,0,extra",
    )
    write_text_file(
        uploads_dir / "b.csv",
        "Amount,class,ID",
        "NaN,1,4",
        "7,1,5.0",
        "Amount,class,ID",
    )
    imported_txns = jobs.run_upload_import(spark, str(uploads_dir), output)
    assert collect_sorted(imported_txns, "txn_id", "amount", "is_fraud") == [
        *[(None, None, None), (None, 7.0, None)],
        *[(1, 25.0, 1), (2, None, None), (4, None, None)],
    ]
    quarantine = spark.read.parquet(f"{output}/quarantine")
    assert collect_sorted(quarantine, "file_name", "line_no") == [("a.csv", 4)]


def test_validation_warns_per_column_and_raises_in_strict_mode(spark, tmp_path, output):
    uploads_dir = tmp_path / "uploads"
    write_text_file(
        uploads_dir / "file_id=1" / "gaps.csv",
        f"{HEADER},Class",
        f"NA{REMAINING_FIELDS},junk",
        "",
    )
    write_text_file(uploads_dir / "file_id=2" / "header_only.csv", f"{HEADER},Class")
    write_text_file(uploads_dir / "file_id=3" / "unlabelled.csv", HEADER)
    with pytest.raises(
        ValueError, match="unlabelled.csv lacks required columns: Class"
    ):
        jobs.run_upload_validation(spark, str(uploads_dir), output, strict=True)
    assert not Path(output).exists()

    results = jobs.run_upload_validation(spark, str(uploads_dir), output)
    assert collect_sorted(results, "file_id", "status") == [
        (1, "warning"),
        (2, "passed"),
        (3, "error"),
    ]
    assert read_json_documents(output, "warnings") == [
        {"file_id": 1, "column_name": "V1", "missing_cells": 1}
    ]


def test_invalid_file_falls_back_to_next_store_not_older_version(
    spark, tmp_path, output
):
    source_files = [
        ("datastore", "a.csv", "x", "1"),
        ("datastore", "a.csv", "x", "1,2"),
        ("local", "a.csv", "x", '"1,2"'),
        ("datastore", "b.csv", "", "1"),
        ("datastore", "c.CSV", "x", "1"),
    ]
    for file_id, (store, name, *lines) in enumerate(source_files):
        write_text_file(
            tmp_path / "in" / f"store={store}" / f"file_id={file_id}" / name, *lines
        )
    assert collect_sorted(
        jobs.run_source_resolution(spark, [str(tmp_path / "in")], output)
    ) == [
        ("a.csv", 3, "loaded", 2, "local", 1),
        ("b.csv", 1, "unreadable", None, None, None),
        ("c.CSV", 1, "unsupported_format", None, None, None),
    ]
    skip_reasons = {
        entry["file_id"]: entry["problem"]
        for entry in read_json_documents(output, "skipped")
    }
    assert skip_reasons == {
        1: "broken_lines",
        3: "empty_header",
        4: "unsupported_format",
    }


def test_import_reads_files_with_any_name_except_committer_files(
    spark, tmp_path, output
):
    file_names = ["a.parquet", "_b.csv", "model_name=other/.c d+.csv"]
    for txn_id, name in enumerate([*file_names, "_SUCCESS", "_temporary/e.csv"]):
        write_text_file(tmp_path / "in" / name, "ID", str(txn_id), "too,long")
    imported_txns = jobs.run_upload_import(spark, str(tmp_path / "in"), output)
    assert collect_sorted(imported_txns, "txn_id") == [(0,), (1,), (2,)]
    quarantined = collect_sorted(
        spark.read.parquet(f"{output}/quarantine"), "file_name"
    )
    assert quarantined == [(".c d+.csv",), ("_b.csv",), ("a.parquet",)]


def test_source_resolution_loads_each_file_from_first_valid_location(
    spark, tmp_path, output
):
    write_text_file(tmp_path / "first" / "file_id=1" / "a.csv", "x", "1,2")
    write_text_file(tmp_path / "first" / "file_id=2" / "b.csv", "y", "first")
    write_text_file(tmp_path / "second" / "file_id=2" / "a.csv", "x", "second")
    write_text_file(tmp_path / "second" / "file_id=1" / "b.csv", "y", "unused")
    jobs.run_source_resolution(
        spark, [str(tmp_path / name) for name in ("absent", "first", "second")], output
    )
    loaded_files = {}
    for source in read_json_documents(output, "sources"):
        (part_file,) = Path(output, "loaded", f"data_set={source['data_set_id']}").glob(
            "part-*"
        )
        loaded_files[source["file_name"]] = (
            Path(source["location"]).name,
            part_file.read_text(),
        )
    assert loaded_files == {
        "a.csv": ("second", "x\nsecond\n"),
        "b.csv": ("first", "y\nfirst\n"),
    }


def test_inference_appends_scores_to_source_columns(spark, tmp_path, output):
    uploads_dir = tmp_path / "uploads"
    lines = [
        f'1{REMAINING_FIELDS},"a, b"',
        f"-1{REMAINING_FIELDS}",
        f"?{REMAINING_FIELDS},c",
        f"1{REMAINING_FIELDS},d,e",
    ]
    write_text_file(uploads_dir / "file_id=1" / "mixed.csv", f"{HEADER},Note", *lines)
    write_text_file(uploads_dir / "file_id=2" / "narrow.csv", "V1,Class", "1,0")
    write_text_file(
        uploads_dir / "model_name=other" / "file_id=3" / "orphan.csv",
        HEADER,
        f"1{REMAINING_FIELDS}",
    )
    registry_path = append_parquet_file(
        tmp_path / "registry", REGISTRY, [make_model_version("cards", 1)]
    )
    forests_path = append_parquet_file(
        tmp_path / "forests", FORESTS, make_stump("cards", "1")
    )

    for _ in range(2):
        summaries = jobs.run_upload_inference(
            spark, str(uploads_dir), registry_path, forests_path, output, "cards"
        )
    assert collect_sorted(summaries) == [
        (1, "scored", "1", 3, 2, 1, False),
        (2, "missing_columns", None, 1, 0, 0, True),
        (3, "no_model", None, 1, 0, 0, False),
    ]
    (part_file,) = Path(output, "predictions", "file=1").glob("part-*")
    scored_rows = csv.DictReader(part_file.read_text().splitlines())
    assert [(row["Note"], row["prediction"]) for row in scored_rows] == [
        ("a, b", "1"),
        ("", "0"),
    ]
    reasons = sorted(
        entry["reason"] for entry in read_json_documents(output, "quarantine")
    )
    assert reasons == [
        "broken_line",
        "missing_columns",
        "no_model",
        "unusable_features",
    ]
