"""Tests for table readers and the scratch directory."""

from pathlib import Path

import pytest

from modelwatch.columns import FEATURES
from modelwatch.filesystem import exists
from modelwatch.operators.uploads import FEATURE_HEADERS
from modelwatch.scaling.scratch import (
    CHECKPOINT_DIR,
    frees_scratch,
    materialize,
    scratch_path,
    scratch_scope,
)
from modelwatch.sources.schemas import BATCHES, TRAIN
from modelwatch.sources.tables import read_first_usable, read_table
from tests.building import INF, append_parquet_file, make_txn
from tests.comparing import collect_sorted


def write_csv(path: Path, header, *rows) -> str:
    path.write_text("\n".join(",".join(line) for line in (header, *rows)) + "\n")
    return str(path)


def test_csv_columns_resolve_by_header_and_invalid_values_become_null(spark, tmp_path):
    header = ["Class", "Note", *reversed(FEATURE_HEADERS)]
    first = ["1.0", '"a, b"', "inf", *["0"] * 27, "2.5"]
    second = ["NA", "", "?", *["0"] * 28]
    df = read_table(
        spark, write_csv(tmp_path / "train.csv", header, first, second), TRAIN
    )
    assert df.columns == [*TRAIN.columns, "Note"]
    assert collect_sorted(df, "is_fraud", "txn_id", "v1", "amount", "Note") == [
        (None, None, 0.0, None, None),
        (1, None, 2.5, INF, "a, b"),
    ]


def test_defaults_fill_missing_required_columns(spark, tmp_path):
    path = write_csv(tmp_path / "batch.csv", FEATURES, ["1"] * 29)
    with pytest.raises(
        ValueError, match="lacks required columns: batch_id, model_name"
    ):
        read_table(spark, path, BATCHES)
    df = read_table(
        spark, path, BATCHES, defaults={"batch_id": 3, "model_name": "cards"}
    )
    assert collect_sorted(df, "batch_id", "model_name", "is_fraud") == [
        (3, "cards", None)
    ]


def test_reads_first_usable_path_and_reports_failures(spark, tmp_path):
    (tmp_path / "torn.parquet").write_text(
        "made up for the test: this is no Parquet file"
    )
    (tmp_path / "model.pkl").write_text("made up for the test")
    invalid_paths = [
        str(tmp_path / name) for name in ("absent.csv", "torn.parquet", "model.pkl")
    ]
    valid_path = append_parquet_file(tmp_path / "good", TRAIN, [make_txn(is_fraud=0)])
    assert read_first_usable(spark, [*invalid_paths, valid_path], TRAIN).count() == 1
    with pytest.raises(
        FileNotFoundError, match="nothing found.*torn.parquet.*unsupported file format"
    ):
        read_first_usable(spark, invalid_paths, TRAIN)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(CHECKPOINT_DIR, "modelwatch-") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert scoped_files and not any(exists(spark, file) for file in scoped_files)
    assert outer_df.count() == 3


def test_job_deletes_scratch_files_and_keeps_result(spark):
    scratch_files = []

    @frees_scratch
    def run_job(session):
        df = materialize(session.range(3))
        scratch_files.extend(df.inputFiles())
        return df.filter("id > 0")

    result_df = run_job(spark)
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)
    assert collect_sorted(result_df) == [(1,), (2,)]
