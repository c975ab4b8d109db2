"""Feature drift detection between production data and the baseline a model was tested on.

Drift checks are based on the statistics from ``distributions.compare_features``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    sqrt,
    when,
)

from modelwatch.columns import FEATURES, MODEL, PREDICTION, PROBABILITY, VERSION
from modelwatch.functions.pvalues import (
    chi_square_p_value,
    ks_p_value,
    normal_two_sided_p_value,
)
from modelwatch.functions.values import is_finite, ratio_or_zero
from modelwatch.operators.distributions import compare_features
from modelwatch.operators.forests import StoredForests, score_with_every_forest
from modelwatch.scaling.features import union_baseline_and_current
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.scratch import materialize
from modelwatch.settings import DriftRules

_KS_POINTS = 256


def exceeds_drift_threshold(
    distance: Column | str, rules: DriftRules = DriftRules()
) -> Column:
    """Check whether a distance is at or above the drift threshold, rounding off floating-point error."""
    return F.round(distance, 12) >= rules.min_distance


def distance_drift_columns(
    metric: str, rules: DriftRules = DriftRules()
) -> list[Column]:
    """Return the ``metric`` column aliased as ``distance``, and the ``drifted`` flag."""
    return [
        col(metric).alias("distance"),
        exceeds_drift_threshold(metric, rules).alias("drifted"),
    ]


def significance_drift_columns(
    test: dict[str, Column], rules: DriftRules = DriftRules()
) -> list[Column]:
    """Return a test's ``statistic`` and ``p_value`` columns, and the ``drifted`` flag."""
    columns = {**test, "drifted": test["p_value"] < rules.significance}
    return [value.alias(name) for name, value in columns.items()]


def ks_test() -> dict[str, Column]:
    """Return the ``statistic`` and ``p_value`` columns of the two-sample Kolmogorov-Smirnov test."""
    statistic = col("ks_statistic")
    p_value = ks_p_value(statistic, col("n_base"), col("n_cur"))
    return {"statistic": statistic, "p_value": p_value}


def chi_square_test() -> dict[str, Column]:
    """Return the chi-square goodness-of-fit columns. A value unseen in the baseline gives a p-value of 0."""
    statistic = col("chi_square")
    p_value = coalesce(chi_square_p_value(statistic, col("levels") - 1), lit(0.0))
    return {"statistic": statistic, "p_value": p_value}


def z_test() -> dict[str, Column]:
    """Return the two-proportion z-test columns (pooled, two-sided, no continuity correction)."""
    p_base, p_cur, n_base, n_cur = map(
        col, ("share_base", "share_cur", "n_base", "n_cur")
    )
    p_pooled = (p_base * n_base + p_cur * n_cur) / (n_base + n_cur)
    standard_error = sqrt(p_pooled * (1 - p_pooled) * (1 / n_base + 1 / n_cur))
    statistic = ratio_or_zero(F.abs(p_cur - p_base), standard_error)
    return {"statistic": statistic, "p_value": normal_two_sided_p_value(statistic)}


def detect_feature_drift(
    comparisons: DataFrame, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Select a test for each feature and add ``test_name``, ``statistic``, ``p_value`` and ``drifted``."""
    is_small = col("n_base") <= rules.small_baseline
    low_cardinality = col("levels") <= rules.max_levels
    candidate_tests = [
        (is_small & (col("levels") <= 2), {"test_name": "z", **z_test()}),
        (is_small & low_cardinality, {"test_name": "chi_square", **chi_square_test()}),
        (is_small, {"test_name": "ks", **ks_test()}),
        (
            low_cardinality,
            {"test_name": "jensen_shannon", "statistic": col("jensen_shannon")},
        ),
    ]
    selected = {
        "test_name": lit("wasserstein"),
        "statistic": col("wasserstein"),
        "p_value": None,
    }
    for condition, test in reversed(candidate_tests):
        selected = {
            key: when(condition, test.get(key)).otherwise(selected[key])
            for key in selected
        }
    exceeds_threshold = exceeds_drift_threshold("statistic", rules)
    drifted = when(is_small, col("p_value") < rules.significance).otherwise(
        exceeds_threshold
    )
    return comparisons.withColumns(selected).withColumn("drifted", drifted)


def dataset_drift(
    feature_drift: DataFrame, by: Sequence[str] = (), rules: DriftRules = DriftRules()
) -> DataFrame:
    """Count each group's compared and drifted features, and flag dataset-level drift."""
    feature_count = count("*")
    drifted_count = count_if("drifted")
    return feature_drift.groupBy(*by).agg(
        feature_count.alias("features_compared"),
        drifted_count.alias("drifted_features"),
        (drifted_count >= feature_count * rules.dataset_share).alias("dataset_drift"),
    )


def drift_alerts(
    comparisons: DataFrame, by: Sequence[str] = (), rules: DriftRules = DriftRules()
) -> DataFrame:
    """Flag groups whose drifted feature count or mean distance (``shift``) exceeds its limit."""
    low_cardinality = col("levels") <= rules.max_levels
    distance = when(low_cardinality, col("jensen_shannon")).otherwise(
        col("wasserstein")
    )
    feature_alert = col("drifted_features") > rules.allowed_drifted_features
    shift_alert = col("shift") > rules.allowed_shift
    summary = comparisons.groupBy(*by).agg(
        count("*").alias("features_compared"),
        count_if(exceeds_drift_threshold(distance, rules)).alias("drifted_features"),
        avg(distance).alias("shift"),
    )
    return summary.withColumns(
        {
            "feature_alert": feature_alert,
            "shift_alert": shift_alert,
            "alert": feature_alert | shift_alert,
        }
    )


def drift_onset(
    comparisons: DataFrame,
    by: Sequence[str],
    period_column: str,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Find each feature's ``onset``: the start of continuous drift through its latest measured period."""
    keys = [*by, "feature"]
    drifted = exceeds_drift_threshold("wasserstein", rules)
    period = col(period_column)
    last_stable_period = F.max(when(~drifted, period)).over(Window.partitionBy(*keys))
    after_last_stable = col("last_calm").isNull() | (period > col("last_calm"))
    return (
        comparisons.withColumn("last_calm", last_stable_period)
        .groupBy(*keys)
        .agg(
            count("*").alias("periods_measured"),
            count_if(drifted).alias("periods_drifted"),
            max_by("wasserstein", period).alias("last_distance"),
            F.min(when(after_last_stable, period)).alias("onset"),
        )
    )


def drift_exposure(
    runs: DataFrame, comparisons: DataFrame, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Compute each candidate run's exposure to drift in its model's traffic, weighted by feature importance."""
    weight = col("importance")
    drifted = exceeds_drift_threshold("wasserstein", rules)
    importances = runs.select("run_id", MODEL, inline("importances"))
    distances = comparisons.select(MODEL, "feature", "wasserstein")
    joined = lookup_join(
        importances.filter(is_finite(weight) & (weight > 0)),
        distances,
        [MODEL, "feature"],
    )
    return joined.groupBy("run_id", MODEL).agg(
        count("*").alias("features_measured"),
        count_if(drifted).alias("drifted_features"),
        (F.sum(weight * col("wasserstein")) / F.sum(weight)).alias("weighted_distance"),
        (F.sum(when(drifted, weight).otherwise(0.0)) / F.sum(weight)).alias(
            "drifted_share"
        ),
    )


def score_drift(
    baseline: DataFrame, current: DataFrame, forests: StoredForests
) -> DataFrame:
    """Compare each stored forest's probabilities on baseline and current data. No labels are required."""
    keys, is_base = [MODEL, VERSION], col("is_base")
    samples = union_baseline_and_current(baseline, current, [MODEL, *forests.features])
    scores = materialize(
        score_with_every_forest(samples, forests).select(
            *keys, is_base, PREDICTION, col(PROBABILITY).alias("value")
        )
    )
    masks = {"base": is_base, "cur": ~is_base}
    means = [
        avg(when(mask, col("value"))).alias(f"mean_{suffix}")
        for suffix, mask in masks.items()
    ]
    flagged_pcts = [
        (100 * avg(when(mask, col(PREDICTION)))).alias(f"flagged_pct_{suffix}")
        for suffix, mask in masks.items()
    ]
    averages = scores.groupBy(*keys).agg(*means, *flagged_pcts)
    comparisons = compare_features(
        scores.filter(is_base), scores.filter(~is_base), keys, (), ["value"]
    )
    metric_columns = averages.drop(*keys).columns
    return comparisons.join(averages, keys).select(
        *keys, "n_base", "n_cur", *metric_columns, "ks_statistic"
    )


def approximate_ks(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    periods: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov ``statistic`` to within 0.004, scanning each input once.

    Each task emits only 256 evenly spaced quantiles per feature and period. This underestimates
    each CDF by less than 1/256, regardless of ties.
    """
    comparisons = compare_features(
        baseline, current, by, periods, features, points=_KS_POINTS
    )
    statistic = col("ks_statistic").alias("statistic")
    return comparisons.select(*by, *periods, "feature", "n_base", "n_cur", statistic)
