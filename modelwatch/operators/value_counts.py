"""Drift statistics computed from value counts using plain aggregations.

These suit low-cardinality features and binned values. Only counts are shuffled, and the number of
distinct values per group is bounded, so current and baseline counts fit in one row as two maps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    exp,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    rint,
    row_number,
    signum,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from modelwatch.columns import FEATURES
from modelwatch.functions.values import prevent_filter_pushdown
from modelwatch.operators.distributions import MIN_SCALE
from modelwatch.scaling.features import (
    FEATURE_NO,
    unpivot_features,
    aggregate_features,
    feature_name,
)
from modelwatch.scaling.joins import lookup_join
from modelwatch.settings import DriftRules

# In baseline standard deviations: the bin width, and the distance beyond which bins are log-spaced.
_GRID_STEP, _EVEN_GRID = 0.0088, 16


def compare_low_cardinality_features(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    periods: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    max_levels: int = DriftRules.max_levels,
) -> DataFrame:
    """Compute the order-independent statistics of ``compare_features`` for low-cardinality features.

    Only features with at most ``max_levels`` distinct values are compared. A cardinality estimate
    on the baseline excludes continuous features first, so only a few columns of ``current`` are read.
    """
    # Hash each value to one of 64 bits. The number of set bits is a lower bound on the cardinality.
    hash_bit = expr("IF(value IS NULL, 0, shiftleft(1L, int(xxhash64(value) & 63)))")
    candidates = (
        unpivot_features(baseline, by, features)
        .groupBy(*by, FEATURE_NO)
        .agg(bit_count(bit_or(hash_bit)).alias("at_least"))
        .filter(col("at_least") <= max_levels)
        .agg(collect_set(FEATURE_NO))
    )
    candidate_names = [
        features[index] for index in sorted(candidates.first()[0])
    ] or features[:1]

    def count_values_capped(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count up to ``max_levels + 1`` values per group, enough to detect that it is over the limit."""
        rank = row_number().over(Window.partitionBy(*keys, FEATURE_NO).orderBy("value"))
        ranked = _count_values(unpivot_features(df, keys, candidate_names)).withColumn(
            "rank", rank
        )
        return ranked.filter(col("rank") <= max_levels + 1)

    def kl_term(share: Column, other_share: Column) -> Column:
        return when(
            share > 0, share * log(2 * share / (share + other_share))
        ).otherwise(0.0)

    paired = _paired_shares(
        count_values_capped(baseline, by),
        count_values_capped(current, [*by, *periods]),
        by,
        periods,
    )
    levels = size("shares")
    highest_level = element_at("shares", -1)
    js_divergence = (
        _sum_over_shares(
            lambda entry: kl_term(entry.p, entry.q) + kl_term(entry.q, entry.p)
        )
        / 2
    )
    chi_square_divergence = _sum_over_shares(
        lambda entry: try_divide(F.pow(entry.q - entry.p, 2), entry.p)
    )
    return paired.filter(levels <= max_levels).select(
        *by,
        *periods,
        feature_name(candidate_names),
        "n_base",
        "n_cur",
        levels.cast("long").alias("levels"),
        sqrt(greatest(js_divergence, lit(0.0))).alias("jensen_shannon"),
        (col("n_cur") * chi_square_divergence).alias("chi_square"),
        when(levels <= 2, highest_level.p).alias("share_base"),
        when(levels <= 2, highest_level.q).alias("share_cur"),
    )


def approximate_wasserstein(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    periods: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Estimate the normalized Wasserstein ``distance`` to within 0.01 plus one percent.

    Values are standardized against the baseline and binned. Bins are log-spaced in the tails,
    which preserves long tails while keeping the number of bins bounded.
    """
    scale = greatest(stddev_pop("value"), lit(MIN_SCALE))
    baseline_stats = aggregate_features(
        baseline, by, features, {"_means": avg("value"), "_scales": scale}
    )
    value = col("value")
    feature_index = col(FEATURE_NO)
    is_tail = F.abs(value) > _EVEN_GRID
    magnitude = F.abs(value)
    log_scaled = when(
        is_tail, signum(value) * (_EVEN_GRID + log(magnitude / _EVEN_GRID))
    ).otherwise(value)
    linear_scaled = when(
        is_tail, signum(value) * _EVEN_GRID * exp(magnitude - _EVEN_GRID)
    ).otherwise(value)

    def count_by_bin(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        binned = (
            unpivot_features(
                baseline_stats.attach(df, by), [*keys, "_means", "_scales"], features
            )
            .withColumn(
                "value",
                (value - col("_means")[feature_index]) / col("_scales")[feature_index],
            )
            .select(
                *keys,
                FEATURE_NO,
                (rint(log_scaled / _GRID_STEP) * _GRID_STEP).alias("value"),
            )
        )
        return _count_values(binned).withColumn("value", linear_scaled)

    def accumulate_cdf_area(acc: Column, entry: Column) -> Column:
        area = acc.area + F.abs(acc.gap) * (entry.value - acc.value)
        return struct(
            area.alias("area"),
            (acc.gap + entry.p - entry.q).alias("gap"),
            entry.value.alias("value"),
        )

    distance = aggregate(
        "shares",
        expr("struct(0D AS area, 0D AS gap, 0D AS value)"),
        accumulate_cdf_area,
    ).area
    paired = _paired_shares(
        count_by_bin(baseline, by), count_by_bin(current, [*by, *periods]), by, periods
    )
    return paired.select(
        *periods,
        *by,
        feature_name(features),
        "n_base",
        "n_cur",
        distance.alias("distance"),
    )


def _count_values(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*df.columns)
        .agg(count("value").alias("count"))
        .filter(col("count") > 0)
    )


def _paired_shares(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], periods: Sequence[str]
) -> DataFrame:
    """Join baseline and current value counts into a ``shares`` array sorted by ascending value.

    It holds every value from either side, with its baseline (``p``) and current (``q``) proportion.
    """

    def collect_count_map(
        counts: DataFrame, keys: Sequence[str], side: str
    ) -> DataFrame:
        count_map = map_from_entries(collect_list(struct("value", "count")))
        return counts.groupBy(*keys, FEATURE_NO).agg(
            count_map.alias(side), F.sum("count").alias(f"n_{side}")
        )

    def to_shares(
        value: Column, baseline_count: Column, current_count: Column
    ) -> Column:
        p = coalesce(baseline_count, lit(0)) / col("n_base")
        q = coalesce(current_count, lit(0)) / col("n_cur")
        return struct(value.alias("value"), p.alias("p"), q.alias("q"))

    paired = lookup_join(
        collect_count_map(current, [*by, *periods], "cur"),
        collect_count_map(baseline, by, "base"),
        [*by, FEATURE_NO],
    )
    return paired.withColumn(
        "shares",
        prevent_filter_pushdown(
            sort_array(map_values(map_zip_with("base", "cur", to_shares)))
        ),
    )


def _sum_over_shares(term: Callable[[Column], Column]) -> Column:
    return aggregate("shares", lit(0.0), lambda acc, entry: acc + term(entry))
