"""Test distribution statistics against their textbook definitions."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, exp, rand, randn, when

from modelwatch.operators import drift, profiles, value_counts
from modelwatch.operators.distributions import compare_features
from modelwatch.scaling import run_arrays, sorted_values
from modelwatch.settings import DriftRules
from tests.building import INF, NAN, make_df
from tests.comparing import assert_rows, collect_sorted
from tests.conftest import cluster_sized, session_settings


def filter_finite(values):
    return [value for value in values if value is not None and math.isfinite(value)]


def compute_ks_and_area(base, current):
    def ecdf(values, x):
        return Fraction(sum(value <= x for value in values), len(values))

    points = sorted({*base, *current})
    cdf_diffs = [abs(ecdf(base, x) - ecdf(current, x)) for x in points]
    area = sum(
        diff * (Fraction(b) - Fraction(a))
        for diff, a, b in zip(cdf_diffs, points, points[1:])
    )
    return float(max(cdf_diffs)), float(area)


def compute_reference_statistics(base, current):
    """Return n_base, n_cur, levels, KS, area between CDFs, Wasserstein, Jensen-Shannon and chi-square."""
    points = {*base, *current}
    base_counts = Counter(base)
    current_counts = Counter(current)
    proportions = [
        (base_counts[x] / len(base), current_counts[x] / len(current)) for x in points
    ]
    divergence = (
        sum(p * math.log(2 * p / sum(pair)) for pair in proportions for p in pair if p)
        / 2
    )
    all_in_baseline = all(p for p, _ in proportions)
    chi_square = (
        sum(len(current) * (q - p) ** 2 / p for p, q in proportions)
        if all_in_baseline
        else None
    )
    ks_statistic, area = compute_ks_and_area(base, current)
    distances = (area / max(np.std(base), 0.001), math.sqrt(max(divergence, 0)))
    return (
        len(base),
        len(current),
        len(points),
        ks_statistic,
        area,
        *map(float, distances),
        chi_square,
    )


def evaluate_feature_drift(spark, base, current, rules=DriftRules()):
    dfs = (
        make_df(spark, "x double", [(float(x),) for x in sample])
        for sample in (base, current)
    )
    return drift.detect_feature_drift(
        compare_features(*dfs, features=["x"]), rules
    ).first()


@pytest.fixture(scope="module")
def samples():
    """Return baseline and current rows: group, period, and continuous, tied and large-offset features."""
    rng = random.Random(3)

    def make_row(group, period, shift):
        smooth = rng.choice([None, NAN, INF, -INF, -0.0, *[rng.gauss(shift, 1)] * 20])
        tied = rng.choice([0.0] * 6 + [1.0, 2.0 + shift])
        return group, period, smooth, tied, 1e6 + rng.expovariate(1 / (1 + shift))

    base = [
        make_row(group, 0, 0)
        for group, n in (("hot", 400), (None, 5), ("idle", 3))
        for _ in range(n)
    ]
    sizes = {
        ("hot", 1): 300,
        ("hot", 2): 40,
        ("hot", 3): 1,
        (None, 1): 9,
        ("new", 1): 4,
    }
    return base, [
        make_row(*key, key[1] - 1) for key, n in sizes.items() for _ in range(n)
    ]


SAMPLE_SCHEMA = "key string, period int, smooth double, tied double, far double"
SAMPLE_FEATURES = ["smooth", "tied", "far"]


@pytest.mark.usefixtures("either_plan")
def test_per_period_baseline_comparison_matches_reference(spark, samples):
    base, current = samples
    expected = []
    for key, period in {row[:2] for row in current}:
        for col_idx, name in enumerate(SAMPLE_FEATURES, start=2):
            base_values = filter_finite(row[col_idx] for row in base if row[0] == key)
            current_values = filter_finite(
                row[col_idx] for row in current if row[:2] == (key, period)
            )
            if base_values and current_values:
                expected.append(
                    (
                        key,
                        period,
                        name,
                        *compute_reference_statistics(base_values, current_values),
                    )
                )
    dfs = (make_df(spark, SAMPLE_SCHEMA, sample) for sample in samples)
    comparison_df = compare_features(*dfs, ["key"], ["period"], SAMPLE_FEATURES)
    assert_rows(
        comparison_df.drop("share_base", "share_cur"),
        expected,
        {"jensen_shannon": 1e-7},
    )


def test_many_small_periods_skip_most_slices_and_stay_exact(spark, monkeypatch):
    captured_dfs = []
    original_fn = sorted_values._stand_ins
    monkeypatch.setattr(
        sorted_values,
        "_stand_ins",
        lambda df, keys: captured_dfs.append(df) or original_fn(df, keys),
    )
    rng = random.Random(5)
    base = [rng.gauss(0, 1) for _ in range(3000)]
    current = {
        period: [rng.gauss(period % 9 - 4, 1) for _ in range(1 + period % 3)]
        for period in range(150)
    }
    rows = [(period, x) for period, values in current.items() for x in values]
    with cluster_sized(spark):
        dfs = make_df(spark, "x double", zip(base)), make_df(
            spark, "period int, x double", rows
        )
        comparison_df = compare_features(*dfs, periods=["period"], features=["x"])

    # Each sample size divides the baseline size, so the area is the mean distance between matching quantiles.
    areas = {
        period: np.abs(np.sort(base) - np.sort(x).repeat(3000 // len(x))).mean()
        for period, x in current.items()
    }
    expected = [
        (period, 3000 + len(current[period]), area / np.std(base))
        for period, area in areas.items()
    ]
    assert_rows(comparison_df.select("period", "levels", "wasserstein"), expected)
    slice_count = captured_dfs[0].filter("is_base").count()
    assert slice_count > 20 and captured_dfs[0].count() <= slice_count + 2 * len(rows)


def test_low_cardinality_comparison_matches_sort_based_comparison(spark, samples):
    dfs = [make_df(spark, SAMPLE_SCHEMA, sample) for sample in samples]
    count_based_df = value_counts.compare_low_cardinality_features(
        *dfs, ["key"], ["period"], SAMPLE_FEATURES, max_levels=4
    )
    sort_based_df = compare_features(*dfs, ["key"], ["period"], SAMPLE_FEATURES).filter(
        "levels <= 4"
    )
    assert_rows(
        count_based_df,
        collect_sorted(sort_based_df, *count_based_df.columns),
        {"jensen_shannon": 1e-7},
    )


@pytest.mark.usefixtures("either_plan")
def test_summary_statistics_match_numpy(spark, samples):
    rows, expected = samples[1], []
    for period in (1, 2, 3):
        for col_idx, name in enumerate(SAMPLE_FEATURES, start=2):
            x = filter_finite(row[col_idx] for row in rows if row[1] == period)
            if x:
                std = float(np.std(x, ddof=1)) if len(x) > 1 else None
                quantiles = np.quantile(x, [0, 0.25, 0.5, 0.75, 1]).tolist()
                expected.append(
                    (period, name, len(x), float(np.mean(x)), std, *quantiles)
                )
    df = make_df(spark, SAMPLE_SCHEMA, rows)
    assert_rows(profiles.describe_features(df, ["period"], SAMPLE_FEATURES), expected)


def test_value_in_every_sorted_run_is_fully_counted_when_sliced(spark):
    tied = when(col("id") % 10 > 0, 0.0).otherwise(col("id") - 1000.0).alias("x")
    df = spark.range(2000, numPartitions=4).select(tied)
    x = df.toArrow()["x"].to_numpy()
    expected = (
        "x",
        2000,
        x.mean().item(),
        x.std(ddof=1).item(),
        -1000.0,
        0.0,
        0.0,
        0.0,
        990.0,
    )
    with cluster_sized(spark), session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}
    ):
        assert_rows(profiles.describe_features(df, features=["x"]), [expected])


VALUES_STRATEGY = st.lists(
    st.integers(-4, 4).map(float) | st.floats(-1e3, 1e3), min_size=1, max_size=12
)


@settings(max_examples=300, deadline=None, database=None)
@given(VALUES_STRATEGY, VALUES_STRATEGY)
def test_array_comparison_matches_reference_for_any_two_samples(base, current):
    columns = {"is_base": [True] * len(base) + [False] * len(current)}
    batch = pa.record_batch({**columns, "cells": [[x] for x in base + current]})
    runs = pa.Table.from_batches(run_arrays.pack([batch], 100, None))
    runs = runs.append_column("lo", [[-INF] * 2]).append_column("hi", [[INF] * 2])
    (result,) = run_arrays.compare(
        run_arrays.Slices(runs, ["feature_no"], ["is_base"])
    ).to_pylist()
    assert (result["gap"], result["area"]) == pytest.approx(
        compute_ks_and_area(base, current), abs=1e-9
    )


def test_inputs_without_finite_values_return_no_rows(spark):
    valid_df, missing_df = (
        make_df(spark, "x double", rows) for rows in ([(1.0,)], [(NAN,), (None,)])
    )
    for dfs in (
        (valid_df, missing_df),
        (missing_df, valid_df),
        (missing_df.limit(0), missing_df.limit(0)),
    ):
        assert compare_features(*dfs, features=["x"]).count() == 0


THREE_LEVEL_SAMPLES = [0] * 50 + [1] * 30 + [2] * 20, [0] * 30 + [1] * 30 + [2] * 40


@pytest.mark.parametrize(
    ("base", "current", "small_baseline", "expected"),
    [
        (range(1, 7), range(3, 9), 1000, ("ks", 0.333333, 0.892778, False)),
        (range(1, 7), range(3, 9), 5, ("wasserstein", 1.171080, None, True)),
        (*THREE_LEVEL_SAMPLES, 100, ("chi_square", 28, 8.315e-07, True)),
        (*THREE_LEVEL_SAMPLES, 99, ("jensen_shannon", 0.172115, None, True)),
        ([0, 1], [0, 1, 2], 1000, ("chi_square", None, 0, True)),
        (
            [1] * 10 + [0] * 90,
            [1] * 20 + [0] * 80,
            1000,
            ("z", 1.980295, 0.047670, True),
        ),
        ([0, 1], [0, 0], 1000, ("z", 1.154701, 0.248213, False)),
        ([7, 7], [7], 1000, ("z", 0, 1, False)),
    ],
)
def test_selects_drift_test_by_baseline_size_and_cardinality(
    spark, base, current, small_baseline, expected
):
    row = evaluate_feature_drift(
        spark, base, current, DriftRules(small_baseline=small_baseline)
    )
    assert (row.test_name, row.statistic, row.p_value, row.drifted) == pytest.approx(
        expected, abs=1e-6
    )


def test_onset_is_start_of_current_drift_streak(spark):
    distances = {
        "relapse": [0.3, 0.05, 0.1, 0.2],
        "recovered": [0.3, 0.0],
        "always": [0.2, 0.2],
    }
    rows = [
        (name, 2 * i, d)
        for name, series in distances.items()
        for i, d in enumerate(series)
    ]
    onsets = drift.drift_onset(
        make_df(spark, "feature string, week int, wasserstein double", rows), [], "week"
    )
    assert collect_sorted(onsets, "feature", "periods_drifted", "onset") == [
        ("always", 2, 0),
        ("recovered", 1, None),
        ("relapse", 3, 4),
    ]


def test_histograms_share_bin_edges_and_keep_empty_bins(spark):
    ddl = "x double, constant double, one_sided double"
    base = make_df(spark, ddl, [(0.0, 5.0, 1.0), (INF, 5.0, 1.0)])
    current = make_df(spark, ddl, [(4.0, 5.0, NAN), (1.0, 5.0, None)])
    bins = profiles.shared_histograms(base, current, [], base.columns, bins=4)
    assert collect_sorted(bins, "feature", "bin_no", "n_base", "n_cur") == [
        *[
            ("constant", 0, 2, 2),
            ("constant", 1, 0, 0),
            ("constant", 2, 0, 0),
            ("constant", 3, 0, 0),
        ],
        *[("x", 0, 1, 0), ("x", 1, 0, 1), ("x", 2, 0, 0), ("x", 3, 0, 1)],
    ]


@pytest.fixture(scope="module")
def large_sides(spark):
    """Return continuous, long-tailed and tied data large enough for downsampling and sketches to be lossy."""

    def make_sample(seed, shift):
        return spark.range(120_000, numPartitions=3).select(
            (randn(seed) + shift).alias("smooth"),
            exp(2 * randn(seed + 10) + shift).alias("tail"),
            when(rand(seed + 20) < 0.7 - shift, 0.0)
            .otherwise(rand(seed + 30))
            .alias("tied"),
        )

    return make_sample(100, 0.0), make_sample(200, 0.05)


def test_approximate_ks_and_wasserstein_are_within_error_bounds(large_sides):
    options = {"features": large_sides[0].columns}
    exact = {
        row.feature: row for row in compare_features(*large_sides, **options).collect()
    }
    ks_rows = drift.approximate_ks(*large_sides, **options).collect()
    wasserstein_rows = value_counts.approximate_wasserstein(
        *large_sides, **options
    ).collect()
    assert len(exact) == len(ks_rows) == len(wasserstein_rows) == 3
    for row in ks_rows:
        assert (row.n_base, row.n_cur) == (120_000, 120_000)
        assert row.statistic == pytest.approx(
            exact[row.feature].ks_statistic, abs=0.004
        )
    for row in wasserstein_rows:
        assert row.distance == pytest.approx(exact[row.feature].wasserstein, abs=0.01)


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(large_sides):
    df = large_sides[0]
    arrow_table = df.toArrow()
    estimates = profiles.approximate_quantiles(df, features=df.columns).collect()
    assert len(estimates) == 3
    for row in estimates:
        x = arrow_table[row.feature].to_numpy()
        assert (row.n, row.min_value, row.max_value) == (len(x), x.min(), x.max())
        for name, probability in profiles.QUARTILES_AND_TAILS.items():
            assert row[name] in x
            assert (
                (x < row[name]).mean()
                <= probability + 0.001
                <= (x <= row[name]).mean() + 0.002
            )
