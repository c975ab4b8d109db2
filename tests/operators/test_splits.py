"""Tests that train/test splits are complete, exactly sized, random and independent of row layout."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from modelwatch.operators.splits import holdout_size, select_baseline, split_rows
from modelwatch.settings import SplitSettings
from modelwatch.sources.schemas import HOLDOUT, SCORED
from tests.building import NAN, at, make_df, make_txn
from tests.comparing import collect_sorted


def test_holdout_size_is_exact(spark):
    row_counts_df = make_df(spark, "n long", [(0,), (1,), (15,), (100,), (10**18 + 1,)])
    holdout_sizes_df = row_counts_df.select(
        holdout_size("n", 0.2), holdout_size("n", 0.07)
    )
    assert collect_sorted(holdout_sizes_df) == [
        (0, 0),
        (1, 1),
        (3, 2),
        (20, 7),
        (2 * 10**17 + 1, 7 * 10**16 + 1),
    ]


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1001).select(
        "id", when(col("id") % 7 > 0, col("id") % 7).alias("gaps")
    )
    assignments = collect_sorted(split_rows(df))
    assert [row[:2] for row in assignments] == collect_sorted(df)
    test_ids = [row_id for row_id, _, split in assignments if split == "test"]
    assert len(test_ids) == 201
    assert 70 < sum(row_id < 500 for row_id in test_ids) < 130

    assert (
        collect_sorted(split_rows(df.repartition(3).sortWithinPartitions(desc("id"))))
        == assignments
    )
    reseeded = collect_sorted(split_rows(df, SplitSettings(seed=7)))
    assert reseeded != assignments
    assert sum(split == "test" for *_, split in reseeded) == 201


def test_groups_are_split_independently(spark):
    df = spark.range(6000).selectExpr(
        "id", "if(id < 1000, 'a', 'b') AS model", "int(id % 9 = 0) AS label"
    )
    single_group_result, multi_group_result = (
        collect_sorted(
            split_rows(input_df, by=["model"], stratify="label").filter("model = 'a'")
        )
        for input_df in (df.filter("model = 'a'"), df)
    )
    assert single_group_result == multi_group_result


@pytest.mark.usefixtures("either_plan")
def test_duplicate_rows_are_sampled_independently(spark):
    df = make_df(
        spark, "id int, x double", [(-1, NAN)] * 500 + [(i, None) for i in range(500)]
    )
    counts = Counter(
        (row_id < 0, split) for row_id, _, split in collect_sorted(split_rows(df))
    )
    assert counts[True, "test"] + counts[True, "train"] == 500
    assert counts[True, "test"] + counts[False, "test"] == 200
    assert 70 < counts[True, "test"] < 130


@pytest.mark.usefixtures("either_plan")
def test_stratified_split_uses_largest_remainder_allocation(spark):
    class_sizes = {
        "uneven": (93, 8),
        "tie": (2, 2),
        "one_class": (11, 0),
        "lonely": (9, 1),
    }
    rows = [
        (key, label, i)
        for key, sizes in class_sizes.items()
        for label, size in enumerate(sizes)
        for i in range(size)
    ]
    df = make_df(spark, "key string, label int, number int", rows)
    split_df = split_rows(df, by=["key"], stratify="label")
    assert Counter(collect_sorted(split_df, "key", "label", "split")) == {
        **{("uneven", 0, "train"): 74, ("uneven", 0, "test"): 19},
        **{("uneven", 1, "train"): 6, ("uneven", 1, "test"): 2},
        **{("tie", 0, "train"): 2, ("tie", 1, "train"): 1, ("tie", 1, "test"): 1},
        **{("one_class", 0, "train"): 8, ("one_class", 0, "test"): 3},
        **{("lonely", 0, None): 9, ("lonely", 1, None): 1},
    }


def test_baseline_uses_holdout_or_falls_back_to_earliest_rows(spark):
    txns_without_holdout = [
        make_txn(model_name="new", txn_id=i, scored_at=at(hours=-i)) for i in range(5)
    ]
    scored_df = make_df(
        spark,
        SCORED,
        [*txns_without_holdout, make_txn(), make_txn(model_name="single")],
    )
    holdout_df = make_df(
        spark,
        HOLDOUT,
        [make_txn(txn_id=9), make_txn(txn_id=9), make_txn(model_name="idle")],
    )
    columns = ("model_name", "baseline_source", "txn_id")
    assert collect_sorted(select_baseline(scored_df, holdout_df), *columns) == [
        *[("cards", "holdout", 9)] * 2,
        *[("new", "first_half", 3), ("new", "first_half", 4)],
    ]
    first_rows_df = select_baseline(scored_df, holdout_df, fallback_rows=1).filter(
        "model_name != 'cards'"
    )
    assert collect_sorted(first_rows_df, *columns) == [
        ("new", "first_rows", 4),
        ("single", "first_rows", 1),
    ]
