"""Tests for repeated refits on append-only train and test sets."""

from pathlib import Path

from modelwatch.functions.values import as_ddl
from modelwatch.jobs.refitting import refit_on_cumulative_data
from modelwatch.settings import ModelSettings, SplitSettings
from modelwatch.sources.schemas import HOLDOUT
from tests.building import make_df, make_separable_txns
from tests.comparing import collect_sorted


def arrivals(count, model, step):
    rows = make_separable_txns(count, seed=step, model_name=model, step=step)
    return [{**row, "txn_id": 1000 * step + row["txn_id"]} for row in rows]


def test_train_test_assignment_is_stable_across_refits(spark, output):
    def refit(rows, step, *models):
        cumulative_df = make_df(
            spark, as_ddl({**HOLDOUT.columns, "step": "bigint"}), rows
        )
        models_df = make_df(spark, "model_name string", [(model,) for model in models])
        settings = ModelSettings(trees=2, max_depth=1)
        return refit_on_cumulative_data(
            cumulative_df, models_df, step, output, settings, SplitSettings()
        )

    rows = [
        row for model in ("cards", "rare", "late") for row in arrivals(40, model, 0)
    ]
    first_holdout = collect_sorted(
        refit(rows, 0, "cards", "rare").holdout, "model_name", "txn_id"
    )
    first_files = sorted(Path(output, "sets").glob("*/step=0/**/part-*"))

    rows += (
        arrivals(20, "cards", 1) + arrivals(40, "cards", 2) + arrivals(20, "late", 1)
    )
    # Only one of these four rows is fraudulent, so a stratified split is not possible.
    rows += arrivals(4, "rare", 2)
    second_refit = refit(rows, 2, "cards", "rare", "late")

    split_sizes = collect_sorted(
        second_refit.attempts, "model_name", "train_size", "test_size"
    )
    assert split_sizes == [("cards", 80, 20), ("late", 48, 12), ("rare", 36, 8)]
    retained_holdout_df = second_refit.holdout.filter(
        "txn_id < 1000 AND model_name != 'late'"
    )
    assert collect_sorted(retained_holdout_df, "model_name", "txn_id") == first_holdout
    assert (
        first_files
        and sorted(Path(output, "sets").glob("*/step=0/**/part-*")) == first_files
    )
    for subdir, file_format in (("binary", "parquet"), ("csv", "csv")):
        written_df = spark.read.load(
            f"{output}/sets/{subdir}", file_format, header=True
        )
        assert collect_sorted(written_df.groupBy("step").count()) == [(0, 80), (2, 124)]
