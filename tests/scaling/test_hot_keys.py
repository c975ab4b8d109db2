"""Check skew-safe ordering and joins against plain Python reference results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from modelwatch.scaling.joins import repartition_for_write, lookup_join
from modelwatch.scaling.ordered import (
    count_below,
    numbered,
    running_totals,
    with_previous_values,
)
from modelwatch.sources.keyed import KeyedTable
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted
from tests.conftest import cluster_sized, session_settings


def get_max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("either_plan")
def test_running_totals_include_ties_and_null_keys(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            rng.choice([None, *range(60)]),
            weight,
        )
        for weight in range(300)
    ]

    def compute_expected_total(key, position):
        rank = {None: -1}
        limit = rank.get(position, position)
        return sum(w for k, p, w in rows if k == key and rank.get(p, p) <= limit)

    df = make_df(spark, "key string, place int, weight long", rows)
    totals_df = running_totals(df, ["key"], ["place"], ["weight"])
    assert_rows(totals_df, [(*row, compute_expected_total(*row[:2])) for row in rows])


@pytest.mark.usefixtures("either_plan")
def test_running_totals_without_groups(spark):
    totals_df = running_totals(spark.range(100), [], ["id"], ["id"])
    assert_rows(totals_df, list(enumerate(accumulate(range(100)))))
    assert running_totals(spark.range(0), [], ["id"], ["id"]).count() == 0


@pytest.mark.usefixtures("either_plan")
def test_duplicate_rows_get_distinct_row_numbers(spark):
    df = make_df(spark, "key string, place int", [("a", 2)] * 50 + [("a", 1), ("b", 3)])
    expected = [
        ("a", 1, 1),
        *(("a", 2, row_number) for row_number in range(2, 52)),
        ("b", 3, 1),
    ]
    assert collect_sorted(numbered(df, ["key"], ["place"], "number")) == expected


@pytest.mark.usefixtures("either_plan")
def test_previous_values_span_block_boundaries(spark):
    df = make_df(
        spark,
        "key int, place int",
        [(position % 2, position) for position in range(41)],
    )
    expected = [(p % 2, p, list(range(p % 2, p, 2))[-3:]) for p in range(41)]
    assert_rows(with_previous_values(df, ["key"], ["place"], "place", 3), expected)


def test_binary_search_counts_entries_below_value(spark):
    items = [1, 2, 2, 2, 5]
    df = make_df(
        spark, "items array<int>, x int", [*((items, x) for x in range(7)), (None, 7)]
    )
    df = count_below(df, "items", col("x"), "below", 5)
    df = count_below(df, "items", col("x"), "upto", 5, or_equal=True)
    expected = [
        (x, sum(i < x for i in items), sum(i <= x for i in items)) for x in range(7)
    ]
    assert collect_sorted(df, "x", "below", "upto") == [*expected, (7, 0, 0)]


@pytest.mark.usefixtures("either_plan")
def test_lookup_join_preserves_rows_and_matches_null_keys(spark):
    df = make_df(
        spark, "key string", [("hot",)] * 60 + [("cold",), (None,), ("unknown",)]
    )
    lookup_df = make_df(
        spark,
        "key string, fact int",
        [("hot", 1), ("cold", 2), (None, 3), ("unused", 4)],
    )
    matched = [("hot", 1)] * 60 + [("cold", 2), (None, 3)]
    assert_rows(
        lookup_join(df, lookup_df, ["key"], "left"), [*matched, ("unknown", None)]
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], "left_semi"), [(key,) for key, _ in matched]
    )


def test_hot_key_is_spread_across_partitions(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(20_000, numPartitions=16).select(key, "id")
    lookup_df = skewed_df.select("key").distinct().withColumn("fact", lit(1))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with cluster_sized(spark), session_settings(spark, no_coalesce_conf):
        assert (
            get_max_partition_fraction(lookup_join(skewed_df, lookup_df, ["key"]))
            < 0.33
        )
        assert (
            get_max_partition_fraction(
                repartition_for_write(skewed_df.select("key"), ["key"])
            )
            < 0.33
        )
        assert (
            get_max_partition_fraction(
                numbered(skewed_df, ["key"], ["id"], "n").filter("n > 0")
            )
            < 0.33
        )


@pytest.fixture
def hot_table(spark, output):
    df = make_df(
        spark, "key string, value int", [("hot", 0)] * 60 + [("warm", 0), ("cold", 0)]
    )
    return KeyedTable(output, ["key"], df, hot_keys=True)


@pytest.mark.usefixtures("either_plan")
def test_upsert_replaces_all_hot_key_rows_and_preserves_duplicates(spark, hot_table):
    for updates in ([("warm", 1)] * 2, [("hot", 2), ("new", 2)], [("hot", 3)] * 40, []):
        hot_table.upsert(make_df(spark, "key string, value int", updates))
    assert collect_sorted(hot_table.read(before=1)) == [
        ("cold", 0),
        *[("hot", 0)] * 60,
        *[("warm", 1)] * 2,
    ]
    assert collect_sorted(hot_table.read()) == [
        ("cold", 0),
        *[("hot", 3)] * 40,
        ("new", 2),
        *[("warm", 1)] * 2,
    ]


def test_upserting_few_hot_keys_uses_broadcast_join(spark, hot_table, monkeypatch):
    plans, original_merge = [], KeyedTable._merge

    def merge_and_capture_plan(table, existing_df, updates):
        merged_df = original_merge(table, existing_df, updates)
        plans.append(merged_df._jdf.queryExecution().executedPlan().toString())
        return merged_df

    monkeypatch.setattr(KeyedTable, "_merge", merge_and_capture_plan)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for key in ("warm", "hot"):
            hot_table.upsert(make_df(spark, "key string, value int", [(key, 1)]))
        assert collect_sorted(hot_table.read()) == [
            ("cold", 0),
            ("hot", 1),
            ("warm", 1),
        ]
    write_plan, read_plan = plans
    for plan in (write_plan, read_plan):
        assert (
            "BroadcastHashJoin" in plan
            and "SortMergeJoin" not in plan
            and "ShuffledHashJoin" not in plan
        )
