"""Tests for grouped forest training, checked against a recursive single-tree reference."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from modelwatch.operators import grouped_forests
from modelwatch.operators.forests import find_corrupt_forests
from modelwatch.operators.grouped_forests import grow_forests
from modelwatch.operators.node_counts import NodeCounter
from modelwatch.scaling.scratch import ScratchTable
from modelwatch.session import MIN_SLICE_ROWS
from modelwatch.settings import ModelSettings
from tests.building import INF, make_df
from tests.comparing import collect_sorted
from tests.conftest import cluster_sized, session_settings

SHALLOW_FOREST_SETTINGS = ModelSettings(trees=5, max_depth=3)


def make_noisy_rows(num_rows, width, seed=0, cardinality=12):
    """Return (values, label, random_draw) rows whose label correlates with the first and last features."""
    rng = random.Random(seed)
    values = [
        [float(rng.randrange(cardinality)) for _ in range(width)]
        for _ in range(num_rows)
    ]
    return [
        (
            row,
            int(row[0] + row[-1] + rng.gauss(0, 3) > cardinality),
            rng.getrandbits(63),
        )
        for row in values
    ]


def train_forests(spark, data_sets, settings=SHALLOW_FOREST_SETTINGS):
    examples = [(fit_id, *row) for fit_id, rows in enumerate(data_sets) for row in rows]
    manifests = [
        (
            fit_id,
            f"m{fit_id}",
            "1",
            [f"x{feature_no}" for feature_no in range(len(rows[0][0]) if rows else 1)],
        )
        for fit_id, rows in enumerate(data_sets)
    ]
    return grow_forests(
        make_df(
            spark,
            "fit_id long, values array<double>, is_fraud int, random_draw long",
            examples,
        ),
        make_df(
            spark,
            "fit_id long, model_name string, model_version string, features array<string>",
            manifests,
        ),
        settings,
    )


def impurity(rows):
    n_samples = sum(weight for *_, weight in rows)
    n_fraud = sum(label * weight for _, label, weight in rows)
    return Fraction(n_fraud * (n_samples - n_fraud), n_samples or 1)


def assert_optimal_subtree(nodes, counter, tree_no, node_no, rows, remaining_depth):
    """Assert that each node has exact weighted counts and the best split among its candidate features."""
    node = nodes.pop((tree_no, node_no))
    assert (node.n_samples, node.n_fraud) == (
        sum(r[2] for r in rows),
        sum(r[1] * r[2] for r in rows),
    )

    def split_at(feature_no, threshold):
        return [r for r in rows if r[0][feature_no] <= threshold], [
            r for r in rows if r[0][feature_no] > threshold
        ]

    (candidates,) = counter.candidates(
        np.array([tree_no << 32 | node_no]), len(rows[0][0])
    )
    min_impurity = min(
        sum(map(impurity, split_at(feature_no, x)))
        for feature_no in candidates
        for x in {r[0][feature_no] for r in rows}
    )
    if remaining_depth == 0 or min_impurity == impurity(rows):
        assert (node.feature, node.threshold, node.left_node, node.right_node) == (
            None,
        ) * 4
        return
    subsets = split_at(int(node.feature[1:]), node.threshold)
    assert (
        int(node.feature[1:]) in candidates
        and sum(map(impurity, subsets)) == min_impurity
    )
    for child, child_rows in zip((node.left_node, node.right_node), subsets):
        assert_optimal_subtree(
            nodes, counter, tree_no, child, child_rows, remaining_depth - 1
        )


DATA_SETS = [
    make_noisy_rows(300, width=5),
    make_noisy_rows(40, width=1, seed=1),
    [([-INF, 7.0], 0, 1), ([INF, 7.0], 1, 2), ([-0.0, 7.0], 0, 3), ([0.0, 7.0], 1, 4)],
    [([1.0], 1, 5)],
    [],
]


@pytest.fixture(scope="module")
def grown(spark):
    return train_forests(spark, DATA_SETS)


def test_splits_are_optimal_and_counts_are_exact(grown):
    counter = NodeCounter(
        SHALLOW_FOREST_SETTINGS.trees,
        SHALLOW_FOREST_SETTINGS.max_bins,
        SHALLOW_FOREST_SETTINGS.seed,
    )
    all_nodes = grown.collect()
    for fit_id, rows in enumerate(DATA_SETS):
        nodes = {
            (node.tree_no, node.node_no): node
            for node in all_nodes
            if node.model_name == f"m{fit_id}"
        }
        for tree_no in range(SHALLOW_FOREST_SETTINGS.trees if rows else 0):
            (weights,) = counter.bootstrap(
                np.array([row[2] for row in rows]), np.array([tree_no]), whole=True
            )
            sampled_rows = [
                (values, label, int(n))
                for (values, label, _), n in zip(rows, weights)
                if n
            ]
            assert_optimal_subtree(
                nodes,
                counter,
                tree_no,
                0,
                sampled_rows,
                SHALLOW_FOREST_SETTINGS.max_depth,
            )
        assert not nodes


def test_forests_are_valid_and_include_feature_lists(grown):
    assert find_corrupt_forests(grown, features=None).isEmpty()
    feature_counts_df = grown.filter("features IS NOT NULL").selectExpr(
        "model_name", "size(features)"
    )
    assert collect_sorted(feature_counts_df) == [
        ("m0", 5),
        ("m1", 1),
        ("m2", 2),
        ("m3", 1),
    ]


def test_blockwise_single_model_training_matches_grouped_training(spark, grown):
    with session_settings(spark, {MIN_SLICE_ROWS: 1}):
        single_model_df = train_forests(spark, [DATA_SETS[0][::-1]])
    assert collect_sorted(single_model_df) == collect_sorted(
        grown.filter("model_name = 'm0'")
    )


def test_job_count_does_not_scale_with_model_count(spark):
    def count_jobs(num_models):
        job_group = f"growing {num_models} forests"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            nodes_df = train_forests(
                spark,
                [make_noisy_rows(30, 4, seed) for seed in range(num_models)],
                ModelSettings(max_depth=2),
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert nodes_df.filter("node_no = 0").count() == 100 * num_models
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(200) <= count_jobs(8) + 2


def test_training_applies_quantile_binning_and_row_sampling(spark):
    rows = [([float(i)], int(i >= 1500), i) for i in range(2000)]
    nodes_df = train_forests(
        spark, [rows], ModelSettings(trees=3, max_depth=1, max_bins=4, sample_rows=500)
    )
    for root in nodes_df.filter("node_no = 0").collect():
        assert root.threshold == 1500.5 and 380 < root.n_samples < 620


def test_empty_input_produces_no_forests(spark):
    assert train_forests(spark, [[]]).isEmpty()


def test_bootstrap_weights_are_poisson_and_uncorrelated_across_trees():
    weights = NodeCounter(trees=2, max_bins=32, seed=42).bootstrap(
        np.arange(100_000), np.arange(2), whole=False
    )
    assert weights.mean() == pytest.approx(
        1, abs=0.01
    ) and weights.var() == pytest.approx(1, abs=0.02)
    assert (weights == 0).mean() == pytest.approx(1 / math.e, abs=0.01)
    assert abs(np.corrcoef(weights)[0, 1]) < 0.02


@pytest.fixture
def level_plans(monkeypatch):
    """Capture the physical plan of each job that appends splits for large models."""
    plans, original_add = [], ScratchTable.add

    def add_spy(table, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        original_add(table, rows)

    monkeypatch.setattr(ScratchTable, "add", add_spy)
    return plans


def test_small_nodes_in_deep_trees_do_not_need_a_job_per_level(spark, level_plans):
    rows = make_noisy_rows(200, width=5)
    settings = ModelSettings(trees=3, max_depth=30)
    with session_settings(spark, {MIN_SLICE_ROWS: 1}):
        nodes = {
            (node.tree_no, node.node_no): node
            for node in train_forests(spark, [rows], settings).collect()
        }
    depth = max(node_no + 1 for _, node_no in nodes).bit_length() - 1
    assert 1 < len(level_plans) < depth - 2

    counter = NodeCounter(settings.trees, settings.max_bins, settings.seed)
    for tree_no in range(settings.trees):
        (weights,) = counter.bootstrap(
            np.array([row[2] for row in rows]), np.array([tree_no]), whole=True
        )
        sampled_rows = [
            (values, label, int(n)) for (values, label, _), n in zip(rows, weights) if n
        ]
        assert_optimal_subtree(
            nodes, counter, tree_no, 0, sampled_rows, settings.max_depth
        )
    assert not nodes


def test_blocks_are_not_shuffled_between_levels(spark, level_plans):
    with session_settings(spark, {MIN_SLICE_ROWS: 1}):
        train_forests(spark, DATA_SETS[:1], ModelSettings(trees=2, max_depth=2))
    histogram_input_plan = (
        level_plans[1].partition("MapInArrow")[2].partition("BroadcastExchange")[0]
    )
    assert "packed" in histogram_input_plan and "Exchange" not in histogram_input_plan


def test_model_blocks_are_colocated_to_reduce_histogram_shuffle(spark, monkeypatch):
    block_locations = []
    grow_by_levels = grouped_forests._grow_by_levels

    def grow_by_levels_spy(blocks_df, steps):
        block_locations.extend(
            blocks_df.selectExpr("input_file_name()", "fit_id").collect()
        )
        return grow_by_levels(blocks_df, steps)

    monkeypatch.setattr(grouped_forests, "_grow_by_levels", grow_by_levels_spy)
    with session_settings(spark, {MIN_SLICE_ROWS: 1}):
        data_sets = [make_noisy_rows(8 * 64, width=2, seed=seed) for seed in range(4)]
        train_forests(spark, data_sets, ModelSettings(trees=1, max_depth=1))
    input_files = {path for path, _ in block_locations}
    assert len(block_locations) == 32 and len(set(block_locations)) < len(
        input_files
    ) + len(data_sets)


def test_large_and_small_models_are_unchanged_without_broadcasts(spark, grown):
    with cluster_sized(spark):
        assert collect_sorted(train_forests(spark, DATA_SETS)) == collect_sorted(grown)
