"""Check that sinks round-trip data and that overwrites and upserts replace only the targeted rows."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from modelwatch.sources import sinks
from modelwatch.sources.keyed import SNAPSHOT_EVERY, KeyedTable
from modelwatch.sources.reports import read_run_reports, write_run_reports
from modelwatch.sources.schemas import RUNS
from tests.building import INF, NAN, make_df, run
from tests.comparing import read_json_documents, collect_sorted


def test_csv_round_trips_edge_case_strings_timestamps_and_doubles(spark, output):
    strings = [
        None,
        "",
        " padded ",
        'say "hi", twice',
        "two\nlines\r\n",
        "#côte 確認",
        "back\\slash",
        "null",
    ]
    doubles = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, INF, -INF, 1e-7, 2e23]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    ddl = "text string, x double, moment timestamp_ntz, batch_id long"
    df = make_df(
        spark, ddl, [(text, x, timestamp, 1) for text, x in zip(strings, doubles)]
    )
    path = sinks.publish_csv(df, output, "rows", "batch_id")
    assert collect_sorted(
        sinks.read_csv_output(spark, path, ddl), *df.columns
    ) == collect_sorted(df)


def test_republishing_overwrites_only_matching_batch_partition(spark, output):
    ddl = "batch_id long, x int"
    sinks.publish_csv(
        make_df(spark, ddl, [(1, 1), (2, 2), (2, 2)]), output, "rows", "batch_id"
    )
    path = sinks.publish_csv(make_df(spark, ddl, [(2, 3)]), output, "rows", "batch_id")
    assert collect_sorted(sinks.read_csv_output(spark, path, ddl), "batch_id", "x") == [
        (1, 1),
        (2, 3),
    ]


@pytest.mark.usefixtures("either_plan")
def test_each_part_file_starts_with_its_partition_header(spark, output):
    lines_df = make_df(
        spark,
        "file_id long, line_no long, text string",
        [(7, n, str(n)) for n in range(2, 60)],
    )
    headers_df = make_df(
        spark, "file_id long, text string", [(7, "first"), (8, "second")]
    )
    path = Path(sinks.publish_csv_lines(lines_df, headers_df, output, "lines"))
    parts = [file.read_text().split() for file in path.glob("file=7/part-*")]
    assert {part[0] for part in parts} == {"first"}
    assert sorted(int(line) for part in parts for line in part[1:]) == list(
        range(2, 60)
    )
    assert [file.read_text() for file in path.glob("file=8/part-*")] == ["second\n"]


def test_reports_are_strict_json_and_preserve_keys(spark, output):
    scores = {"recall": NAN, "Émoi": INF, "f1_score": None, "accuracy": 0.1 + 0.2}
    edge_case_run = run(1, "côte", scores, importances=[])
    path = write_run_reports(
        make_df(spark, RUNS, [edge_case_run, run(2, "m", None, importances=None)]),
        output,
    )
    first, second = sorted(
        read_json_documents(path), key=lambda document: document["run_id"]
    )
    json.dumps(first, allow_nan=False)
    assert first["metrics"] == {
        "recall": None,
        "Émoi": None,
        "f1_score": None,
        "accuracy": 0.1 + 0.2,
    }
    assert second == {
        "run_id": 2,
        "model_name": "m",
        "metrics": {},
        "feature_importance": {},
    }
    assert (
        dict(collect_sorted(read_run_reports(spark, path), "entry_name", "entry_value"))
        == first["metrics"]
    )
    with pytest.raises(FileNotFoundError):
        read_run_reports(spark, f"{output}/absent")


@pytest.fixture
def table(spark, output):
    return KeyedTable(
        output, ["key"], make_df(spark, "key int, value int", [(0, 0), (1, 0)])
    )


def test_upserts_replace_keys_across_snapshots(spark, table):
    expected = {0: 0, 1: 0}
    for step in range(SNAPSHOT_EVERY + 2):
        previous_state = dict(expected)
        expected[1 + step % 5] = step
        table.upsert(make_df(spark, "value int, key int", [(step, 1 + step % 5)]))
    assert collect_sorted(table.read()) == sorted(expected.items())
    assert collect_sorted(table.read(before=SNAPSHOT_EVERY + 1)) == sorted(
        previous_state.items()
    )
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "revision=16",
        "revision=17",
    }


def test_uncommitted_revision_is_ignored_and_replay_is_noop(spark, table):
    table.upsert(make_df(spark, "key int, value int", [(1, 1)]), revision=0)
    uncommitted_dir = Path(table.path, "revision=1")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text(
        "made up for the test: a write that was cut short"
    )
    assert collect_sorted(table.read()) == [(0, 0), (1, 1)]

    for value in (2, 3):
        table.upsert(make_df(spark, "key int, value int", [(1, value)]), revision=1)
    assert collect_sorted(table.read()) == [(0, 0), (1, 2)]
