"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from modelwatch.cli import COMMANDS, build_parser, resolve_job_arguments, main
from modelwatch.settings import ModelSettings, SplitSettings

SAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "config" / "settings.toml"


def parse_job_arguments(*argv):
    options = build_parser().parse_args(argv)
    return resolve_job_arguments(COMMANDS[options.command], options)


def test_settings_precedence_is_cli_then_file_then_defaults():
    path_args = ["--transactions", "in", "--output", "out", "--target", "published"]
    settings_args = ["--settings", str(SAMPLE_SETTINGS_PATH), "--set", "model.trees=5"]
    arguments = parse_job_arguments("quick-train", *path_args, *settings_args)
    assert arguments["model"] == ModelSettings(trees=5, max_depth=30)
    assert arguments["split"] == SplitSettings()
    assert parse_job_arguments(
        "tracked-train", *path_args, "--tags", '{team = "risk"}'
    )["tags"] == {"team": "risk"}


@pytest.mark.parametrize(
    "setting", ["split.test_share=2", "split.size=1", "forest.trees=1", "split"]
)
def test_invalid_settings_are_usage_errors(setting):
    with pytest.raises(SystemExit, match="2"):
        main(["prepare", "--transactions", "in", "--output", "out", "--set", setting])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_query_result_is_printed_and_saved(spark, small_data, output, capsys):
    assert (
        main(
            [
                "query",
                "--name",
                "dataset_summary",
                "--data-dir",
                small_data,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert "fraud_rate" in capsys.readouterr().out
    assert spark.read.parquet(f"{output}/dataset_summary").count() == 3


def test_missing_input_fails_with_error_message(spark, output, capsys):
    assert (
        main(["prepare", "--transactions", f"{output}/absent.csv", "--output", output])
        == 1
    )
    assert "nothing found at" in capsys.readouterr().err
