"""Compact distribution sketches for approximate quantiles and ranks.

Uses KLL sketches (Karnin, Lang and Liberty, 2016), which Spark builds about three times as fast
as ``percentile_approx``. A sketch is exact up to ``SKETCH_SIZE`` values. Beyond that, randomized
compaction makes estimates vary slightly between runs: the normalized rank error is below 0.0004
with 99% confidence, and an error of 0.001 corresponds to about seven standard deviations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, kll_sketch_get_quantile_double, when

from modelwatch.functions.values import quoted
from modelwatch.session import task_count

SKETCH_SIZE = 8000


def sketch_features(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute ``summaries`` per group: the sketch, count, min and max of each feature's finite values.

    Features are not unpivoted, because Spark falls back to sort-based aggregation once a task has
    many groups of object aggregates.
    """

    def build_summary_sql(name: str) -> str:
        value = f"IF(abs({name}) < double('inf'), double({name}), NULL)"
        return (
            f"struct(kll_sketch_agg_double({value}, {SKETCH_SIZE}) AS sketch, count({value}) AS n,"
            f" min({value}) AS min_value, max({value}) AS max_value)"
        )

    summaries = expr(
        f"array({', '.join(build_summary_sql(quoted(name)) for name in features)})"
    )
    # Each task emits one partial sketch per group, and a single task merges them. Coalesce so that
    # the number of partial sketches scales with cluster size rather than data size.
    coalesced_df = df.coalesce(4 * task_count(df.sparkSession))
    return coalesced_df.groupBy(*by).agg(summaries.alias("summaries"))


def quantiles(summary: Column, probabilities: Sequence[float]) -> Column:
    """Return a sketch's approximate quantiles at ``probabilities``, or null if it is empty."""
    probability_array = expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    return when(
        summary["n"] > 0,
        kll_sketch_get_quantile_double(summary["sketch"], probability_array),
    )


def quantile_grid(summary: Column, num_bins: int) -> Column:
    """Return the medians of ``num_bins`` equal-frequency bins of a sketched feature.

    The grid's CDF is within ``0.5 / num_bins`` of the sketch's CDF at any value, regardless of
    how many values are tied.
    """
    return quantiles(summary, [(index + 0.5) / num_bins for index in range(num_bins)])
