"""Exact two-sample comparisons across many features, groups and periods in one query plan.

When many periods are compared with one baseline, the baseline is not replicated per period. It
is sorted once, and each period's values are ranked against it, so the cost scales with the row
count rather than with rows times periods.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lit,
    nvl2,
    sequence,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from modelwatch.columns import FEATURES
from modelwatch.scaling.features import union_baseline_and_current, feature_name
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.ordered import count_below
from modelwatch.scaling.run_arrays import compare
from modelwatch.scaling.scratch import materialize
from modelwatch.scaling.sorted_values import (
    MOMENTS,
    SlicedRuns,
    build_packed_runs,
    with_pooled_moments,
)

# Lower bound on the baseline standard deviation, so a near-constant baseline does not inflate distances.
MIN_SCALE = 0.001

# Per-slice partial aggregates: column name -> (data type, function that merges them across slices).
_PARTIAL_AGGREGATES = {
    "n_base": ("bigint", F.max),
    "n_cur": ("bigint", F.max),
    "base_levels": ("bigint", F.sum),
    "new_levels": ("bigint", F.sum),
    "base_matched": ("bigint", F.sum),
    "base_reached": ("double", F.max),
    "gap": ("double", F.max),
    "information": ("double", F.sum),
    "misfit": ("double", F.sum),
    "highest_base": ("double", F.max),
    "highest_cur": ("double", F.max),
    "area": ("double", F.sum),
}


def compare_features(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    periods: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    *,
    points: int | None = None,
) -> DataFrame:
    """Compare each ``feature`` of each group and period with the group's baseline.

    ``by`` identifies groups that have their own baseline, such as models. ``periods`` further splits
    only the current rows, into weeks, batches or files. Non-finite values are dropped per feature,
    not per row. Returns one row per group, period and feature with values in both samples:

    - ``n_base``, ``n_cur``, and ``levels``, the number of distinct values across both samples;
    - ``ks_statistic``, the maximum distance between the empirical CDFs;
    - the ``area`` between the CDFs, and ``wasserstein``, that area in baseline standard deviations;
    - ``jensen_shannon``, the square root of the Jensen-Shannon divergence (natural log);
    - ``chi_square``, the goodness of fit to the baseline proportions, null if the baseline lacks a value;
    - ``share_base`` and ``share_cur``, the proportions of the higher value, if ``levels`` is at most 2.

    All statistics are exact unless ``points`` downsamples the values (see ``build_packed_runs``).
    """
    samples = union_baseline_and_current(baseline, current, [*by, *features], periods)
    return compare_sides(samples, by, features, periods, points)


def compare_sides(
    samples: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    periods: Sequence[str] = (),
    points: int | None = None,
) -> DataFrame:
    """Like ``compare_features``, with both samples in one DataFrame, distinguished by ``is_base``."""
    runs = build_packed_runs(samples, [*by, *periods, "is_base"], features, points)
    return _compare_runs(runs, by, periods, features)


def compare_with_packed(
    baseline_runs: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    periods: Sequence[str] = (),
) -> DataFrame:
    """Like ``compare_features``, with a reusable baseline precomputed by ``build_packed_runs``."""
    current_runs = build_packed_runs(current, [*by, *periods], FEATURES)
    return _compare_runs(
        union_baseline_and_current(
            baseline_runs, current_runs, baseline_runs.columns, periods
        ),
        by,
        periods,
        FEATURES,
    )


def _compare_runs(
    runs: DataFrame, by: Sequence[str], periods: Sequence[str], features: Sequence[str]
) -> DataFrame:
    sliced = SlicedRuns(runs, by, [*periods, "is_base"])
    result_schema = {**dict(runs.select(*sliced.samples).dtypes), **MOMENTS}
    result_schema |= {
        name: data_type for name, (data_type, _) in _PARTIAL_AGGREGATES.items()
    }
    keys = [*sliced.series, *periods]
    if sliced.cuts is None:
        merged = _merge_partial_aggregates(sliced.measure(compare, result_schema), keys)
    else:
        merged = _combine_slices(sliced, result_schema, keys)
    statistics = [value.alias(name) for name, value in _statistics().items()]
    return merged.select(
        *by, *periods, feature_name(features), "n_base", "n_cur", *statistics
    )


def _merge_partial_aggregates(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    stddev = sqrt(try_divide(F.sum("squares"), F.sum("weight")))
    return (
        with_pooled_moments(partials, keys)
        .groupBy(*keys)
        .agg(
            greatest(stddev, lit(MIN_SCALE)).alias("scale"),
            *(
                merge_fn(name).alias(name)
                for name, (_, merge_fn) in _PARTIAL_AGGREGATES.items()
            ),
        )
    )


def _combine_slices(
    sliced: SlicedRuns, result_schema: dict[str, str], keys: Sequence[str]
) -> DataFrame:
    """Merge per-slice results into one row per comparison.

    A period has no values in most slices, so the baseline statistics and the areas of the skipped
    slices are added separately.
    """
    is_base = col("is_base")
    series = sliced.series
    columns = sliced.occupied.columns
    baseline = _with_empty_slices(
        sliced.cuts.attach(sliced.occupied.filter(is_base), series)
    ).select(*columns)
    skipped = materialize(_skipped_slice_areas(sliced, baseline))
    crossings = skipped.filter(col("crossing").isNotNull()).withColumns(
        {"slice": col("crossing"), "below": col("upto")}
    )
    extra_slices = baseline.filter("below = upto").union(crossings.select(*columns))
    partials = materialize(
        sliced.measure(
            partial(compare, with_baselines=True), result_schema, extra_slices
        )
    )

    baseline_columns = ["scale", "base_levels"]
    current = partials.filter(~is_base).unionByName(
        skipped.select(*keys, "area"), allowMissingColumns=True
    )
    base_stats = _merge_partial_aggregates(partials.filter(is_base), series).select(
        *series, *baseline_columns
    )
    return lookup_join(
        _merge_partial_aggregates(current, keys).drop(*baseline_columns),
        base_stats,
        series,
    )


def _with_empty_slices(occupied: DataFrame) -> DataFrame:
    """Add rows for the empty slices around a sample's non-empty ones. Requires the ``_cuts`` column."""
    source_slice = col("slice")
    slice_no = col("number")
    first_slice = when(col("below") == 0, 0).otherwise(source_slice)
    last_slice = coalesce(col("next_slice") - 1, size("_cuts"))
    cumulative_count = when(slice_no < source_slice, 0).otherwise(col("upto"))
    return occupied.withColumn(
        "number", explode(sequence(first_slice, last_slice))
    ).withColumns(
        {
            "below": when(slice_no == source_slice, col("below")).otherwise(
                cumulative_count
            ),
            "upto": cumulative_count,
            "mass": when(slice_no < source_slice, 0.0).otherwise(col("mass")),
            "slice": slice_no,
        }
    )


def _skipped_slice_areas(sliced: SlicedRuns, baseline: DataFrame) -> DataFrame:
    """For each non-empty slice of a period, compute the ``area`` over the empty slices that follow it.

    The period's CDF is constant there while the baseline's increases, so they intersect in at most one
    slice, the ``crossing``, which must be evaluated separately. On either side of it, the area is derived
    from the baseline's cumulative counts and sums. A period's first slice also covers all earlier slices.
    """
    sorted_slices = sort_array(
        collect_list(expr("struct(slice, upto / total AS share, mass / total AS mass)"))
    )
    baseline_cdfs = baseline.groupBy(*sliced.series).agg(
        sorted_slices["share"].alias("shares"), sorted_slices["mass"].alias("masses")
    )
    period_slices = lookup_join(
        sliced.occupied.filter("NOT is_base"),
        sliced.cuts.attach(baseline_cdfs, sliced.series),
        sliced.series,
    )

    def integrate(end_slice: Column, offset: Column | int) -> Column:
        """Integrate the baseline CDF minus ``offset`` up to the end of ``end_slice``."""
        span = coalesce(get("_cuts", end_slice) - col("_cuts")[0], lit(0.0))
        return coalesce(
            span * (get("shares", end_slice) - offset) - get("masses", end_slice),
            lit(0.0),
        )

    slice_no = col("slice")
    cdf = col("upto") / col("total")
    crossing = col("crossing")
    last_slice = coalesce(col("next_slice") - 1, size("_cuts"))
    start = integrate(slice_no, cdf)
    end = integrate(last_slice, cdf)
    area_around_crossing = F.abs(integrate(crossing - 1, cdf) - start) + F.abs(
        end - integrate(crossing, cdf)
    )
    leading_area = when(col("below") == 0, integrate(slice_no - 1, 0)).otherwise(0.0)
    return (
        count_below(period_slices, "shares", cdf, "crossing", sliced.most_cuts + 1)
        .withColumn(
            "crossing",
            when(crossing.between(slice_no + 1, last_slice) & (cdf < 1), crossing),
        )
        .withColumn(
            "area",
            leading_area + nvl2(crossing, area_around_crossing, F.abs(end - start)),
        )
        .drop("shares", "masses", "_cuts")
    )


def _statistics() -> dict[str, Column]:
    """Return the final statistics, accounting for baseline-only values that the partial aggregates omit."""
    unmatched_share = (col("n_base") - col("base_matched")) / col("n_base")
    divergence = (col("information") + unmatched_share * math.log(2)) / 2
    chi_square = col("misfit") + col("n_cur") * unmatched_share
    levels = col("base_levels") + col("new_levels")
    area = greatest("area", lit(0.0))
    current_has_max = col("highest_cur") > 0
    share_base = when(current_has_max, col("highest_base")).otherwise(
        1 - col("base_reached")
    )
    return {
        "levels": levels,
        "ks_statistic": col("gap"),
        "area": area,
        "wasserstein": area / col("scale"),
        "jensen_shannon": sqrt(greatest(divergence, lit(0.0))),
        "chi_square": when(col("new_levels") == 0, chi_square),
        "share_base": when(levels <= 2, share_base),
        "share_cur": when(levels <= 2, col("highest_cur")),
    }
