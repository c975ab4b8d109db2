"""Feature and score profiling: summary statistics, quantiles and histograms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from modelwatch.columns import FEATURES, LABEL, PROBABILITY
from modelwatch.scaling.features import (
    FEATURE_NO,
    union_baseline_and_current,
    unpivot_features,
    aggregate_features,
    feature_name,
)
from modelwatch.scaling.run_arrays import describe
from modelwatch.scaling.sketches import quantiles, sketch_features
from modelwatch.scaling.sorted_values import (
    MOMENTS,
    SlicedRuns,
    build_packed_runs,
    with_pooled_moments,
)

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
QUARTILES_AND_TAILS = {"q01": 0.01, **QUARTILES, "q99": 0.99}


def describe_features(
    df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, min, max and quartiles.

    Quartiles are exact and linearly interpolated. This avoids Spark's exact ``percentile``, which
    would hold all of a group's distinct values in one buffer.
    """
    group_keys = [*by, FEATURE_NO]
    result_schema = {
        **MOMENTS,
        **dict.fromkeys(["min_value", "max_value", *QUARTILES], "double"),
    }
    runs = SlicedRuns(build_packed_runs(df, by, features), by)
    partial_stats = runs.measure(partial(describe, quantiles=QUARTILES), result_schema)
    return (
        with_pooled_moments(partial_stats, group_keys)
        .groupBy(*by, feature_name(features))
        .agg(
            F.sum("weight").alias("n"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(F.sum("squares"), F.sum("weight") - 1)).alias("std"),
            F.min("min_value").alias("min_value"),
            *(F.sum(name).alias(name) for name in QUARTILES),
            F.max("max_value").alias("max_value"),
        )
    )


def approximate_quantiles(
    df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate quartiles and tail quantiles within 0.1% rank error, in one scan that shuffles only sketches."""
    sketches = sketch_features(df, by, features).select(
        *by, posexplode("summaries").alias(FEATURE_NO, "summary")
    )
    estimates = sketches.filter(col("summary.n") > 0).withColumn(
        "estimates", quantiles(col("summary"), list(QUARTILES_AND_TAILS.values()))
    )
    quantile_cols = [
        col("estimates")[i].alias(name) for i, name in enumerate(QUARTILES_AND_TAILS)
    ]
    return estimates.select(
        *by,
        feature_name(features),
        "summary.n",
        "summary.min_value",
        *quantile_cols,
        "summary.max_value",
    )


def shared_histograms(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    bins: int = 10,
) -> DataFrame:
    """Build each feature's baseline and current histograms on shared equal-width bins from ``lo`` to ``hi``."""
    value = col("value")
    lo = col("lo")
    hi = col("hi")
    is_base = col("is_base")
    combined = union_baseline_and_current(baseline, current, [*by, *features])
    ranges = aggregate_features(
        combined, by, features, {"lo": F.min(value), "hi": F.max(value)}
    )
    feature_bounds = {name: col(name)[col(FEATURE_NO)] for name in ("lo", "hi")}
    position = coalesce(try_divide(bins * (value - lo), hi - lo), lit(0.0))
    counts = (
        unpivot_features(
            ranges.attach(combined, by), [*by, "lo", "hi", "is_base"], features
        )
        .filter(value.isNotNull())
        .withColumns(feature_bounds)
        .groupBy(*by, FEATURE_NO, lo, hi, _bin_no(position, bins))
        .agg(count_if(is_base).alias("n_base"), count_if(~is_base).alias("n_cur"))
    )
    share_cols = {"n_base": "share_base", "n_cur": "share_cur"}
    filled = _with_empty_bins(counts, [*by, FEATURE_NO, "lo", "hi"], share_cols, bins)
    return filled.dropna(subset=list(share_cols.values())).select(
        *by, feature_name(features), "bin_no", lo, hi, *share_cols, *share_cols.values()
    )


def probability_histogram(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Count rows and fraud labels per equal-width probability bin. The last bin includes 1."""
    counts = (
        scored.filter(col(PROBABILITY).between(0, 1))
        .groupBy(*by, _bin_no(bins * col(PROBABILITY), bins))
        .agg(
            count("*").alias("row_count"),
            count_if(col(LABEL) == 1).alias("fraud_count"),
        )
    )
    return _with_empty_bins(counts, by, {"row_count": "row_share"}, bins)


def _bin_no(position: Column, bins: int) -> Column:
    return least(floor(position), lit(bins - 1)).alias("bin_no")


def _with_empty_bins(
    counts: DataFrame, by: Sequence[str], share_cols: dict[str, str], bins: int
) -> DataFrame:
    """Fill each group's missing bins with zero counts and add each bin's share of the group total.

    ``share_cols`` maps count column names to output share column names.
    """
    count_cols = counts.drop(*by, "bin_no").columns
    counts_by_bin = map_from_entries(
        collect_list(struct("bin_no", struct(*count_cols)))
    )
    totals = struct(*(F.sum(name).alias(name) for name in share_cols))
    bin_numbers = explode(sequence(lit(0).cast("long"), lit(bins - 1)))
    filled_counts = {
        name: coalesce(col("bins")[col("bin_no")][name], lit(0)) for name in count_cols
    }
    return (
        counts.groupBy(*by)
        .agg(counts_by_bin.alias("bins"), totals.alias("totals"))
        .withColumn("bin_no", bin_numbers)
        .withColumns(filled_counts)
        .withColumns(
            {
                share: try_divide(name, f"totals.{name}")
                for name, share in share_cols.items()
            }
        )
        .drop("bins", "totals")
    )
