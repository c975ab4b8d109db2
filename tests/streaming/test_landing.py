"""Check that the streaming source ingests each landing file exactly once, using the file's own schema."""

import pytest

from modelwatch.sources.schemas import BATCHES, SCORED
from modelwatch.streaming.landing import LandingFileSource
from tests.building import (
    append_parquet_file,
    write_text_file,
    write_parquet_file,
    make_txn,
)
from tests.comparing import collect_sorted


def collect_new_batches(source, output, *columns):
    """Return the rows of each new micro-batch, keyed by batch ID."""
    batches = {}

    def collect_batch(batch_df, batch_id):
        assert batch_df.dtypes == source.nothing().dtypes
        batches[batch_id] = collect_sorted(batch_df, *columns)

    source.drain(collect_batch, output, "notes")
    return batches


def test_hidden_and_mixed_format_files_are_ingested_exactly_once(
    spark, tmp_path, output
):
    partition_dir = tmp_path / "in" / "model_name=cards"
    write_parquet_file(
        partition_dir / "a.parquet", {"txn_id": [1], "is_fraud": [1], "note": ["extra"]}
    )
    write_parquet_file(
        partition_dir / "[b].parquet", {"txn_id": [2], "is_fraud": [0.0]}
    )
    write_parquet_file(partition_dir / "_c.parquet", {"ID": [3], "Class": [1]})
    write_text_file(partition_dir / "d.csv", "Class,ID", "0,4")
    write_text_file(partition_dir / "e.json", '{"txn_id": 5}')
    write_text_file(partition_dir / "_started_17", "a writer's marker")
    source = LandingFileSource(spark, [(str(partition_dir.parent), BATCHES)])
    columns = ["txn_id", "is_fraud", "model_name"]
    labels = enumerate([1, 0, 1, 0, None], start=1)
    assert collect_new_batches(source, output, *columns) == {
        0: [(*row, "cards") for row in labels]
    }

    write_text_file(partition_dir / ".f.csv", "txn_id,Is_Fraud", "6,1")
    assert collect_new_batches(source, output, *columns) == {1: [(6, 1, "cards")]}
    assert collect_new_batches(source, output, *columns) == {}


def test_backlog_is_processed_oldest_first(spark, tmp_path, output):
    for txn_id in range(11):
        scored_path = append_parquet_file(
            tmp_path / "in", SCORED, [make_txn(txn_id=txn_id)]
        )
    batches = collect_new_batches(
        LandingFileSource(spark, [(scored_path, SCORED)], max_files=4), output, "txn_id"
    )
    assert batches == {
        batch_id: [(txn_id,) for txn_id in range(11) if txn_id // 4 == batch_id]
        for batch_id in range(3)
    }


def test_checkpoint_without_file_log_is_rejected(spark, tmp_path):
    scored_path = append_parquet_file(tmp_path / "in", SCORED, [make_txn()])
    write_text_file(tmp_path / "out" / "checkpoints" / "notes" / "offsets" / "0", "v1")
    with pytest.raises(FileNotFoundError, match="count twice"):
        collect_new_batches(
            LandingFileSource(spark, [(scored_path, SCORED)]), str(tmp_path / "out")
        )
