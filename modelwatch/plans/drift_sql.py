"""DuckDB SQL reference implementations of the ``drift`` queries."""

from modelwatch.plans.shared_sql import (
    CHI_SQUARE_P_VALUE,
    FEATURES,
    KS_P_VALUE,
    STORED_FORESTS,
    WEEK_START,
    Z_P_VALUE,
    drift_stats_ctes,
    holdout_drift_stats_ctes,
    unpivot_finite_features,
    forest_scoring_ctes,
)

_BY_WEEK = holdout_drift_stats_ctes("scored_txns", WEEK_START)

DRIFT_WASSERSTEIN = f"""
    WITH {holdout_drift_stats_ctes("scored_txns")}
    SELECT model_name, feature, n_base, n_cur, area, wasserstein AS distance,
        distance >= 0.1 AS drifted
    FROM compared"""

DRIFT_KS = f"""
    WITH {holdout_drift_stats_ctes("batch_txns")}
    SELECT model_name, feature, n_base, n_cur, ks AS statistic, {KS_P_VALUE} AS p_value,
        p_value < 0.05 AS drifted
    FROM compared"""

DRIFT_JENSEN_SHANNON = f"""
    WITH {_BY_WEEK}
    SELECT model_name, period AS week_start, feature, levels, n_base, n_cur,
        jensen_shannon AS distance, distance >= 0.1 AS drifted
    FROM compared WHERE levels <= 5"""

DRIFT_CHI_SQUARE = f"""
    WITH {_BY_WEEK}
    SELECT model_name, period AS week_start, feature, levels, n_base, n_cur, chi AS statistic,
        {CHI_SQUARE_P_VALUE} AS p_value, p_value < 0.05 AS drifted
    FROM compared WHERE levels BETWEEN 3 AND 5"""

DRIFT_Z_TEST = f"""
    WITH {_BY_WEEK}
    SELECT model_name, period AS week_start, feature, n_base, n_cur, share_base, share_cur,
        z AS statistic, {Z_P_VALUE} AS p_value, p_value < 0.05 AS drifted
    FROM compared WHERE levels <= 2"""

DRIFT_HISTOGRAMS = f"""
    WITH sides AS (
        {unpivot_finite_features("holdout_txns", "model_name, true AS is_base")}
        UNION ALL {unpivot_finite_features("scored_txns", "model_name, false AS is_base")}),
    ranges AS (
        SELECT model_name, feature, min(x) AS lo, max(x) AS hi,
            count(*) FILTER (is_base) AS base_total, count(*) FILTER (NOT is_base) AS cur_total
        FROM sides GROUP BY ALL HAVING base_total > 0 AND cur_total > 0),
    counts AS (
        SELECT model_name, feature,
            CASE WHEN lo = hi THEN 0 ELSE least(floor(10 * (x - lo) / (hi - lo)), 9) END::BIGINT
                AS bin_no,
            count(*) FILTER (is_base) AS b, count(*) FILTER (NOT is_base) AS c
        FROM sides JOIN ranges USING (model_name, feature) GROUP BY ALL)
    SELECT model_name, feature, bin_no, lo, hi, coalesce(b, 0) AS n_base, coalesce(c, 0) AS n_cur,
        n_base / base_total AS share_base, n_cur / cur_total AS share_cur
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM ranges)
    LEFT JOIN counts USING (model_name, feature, bin_no)"""

DRIFT_ALERTS = f"""
    WITH {_BY_WEEK}
    SELECT model_name, period AS week_start, count(*) AS features_compared,
        count(*) FILTER (distance >= 0.1) AS drifted_features, avg(distance) AS shift,
        drifted_features > 3 AS feature_alert, shift > 0.15 AS shift_alert,
        feature_alert OR shift_alert AS alert
    FROM (SELECT *, if(levels <= 5, jensen_shannon, wasserstein) AS distance FROM compared)
    GROUP BY model_name, period"""

DRIFT_ONSET = f"""
    WITH {_BY_WEEK}
    SELECT model_name, feature, count(*) AS weeks_measured,
        count(*) FILTER (drifted) AS weeks_drifted,
        arg_max(wasserstein, period) AS last_distance, min(period) FILTER (unbroken) AS onset_week
    FROM (
        SELECT *, round(wasserstein, 12) >= 0.1 AS drifted,
            bool_and(drifted) OVER (PARTITION BY model_name, feature ORDER BY period DESC) AS unbroken
        FROM compared)
    GROUP BY model_name, feature"""

_MERCHANT_AMOUNTS = """(
    SELECT merchant_id, 0 AS period, amount AS x
    FROM {} WHERE merchant_id IS NOT NULL AND isfinite(amount))"""
_PAST_AMOUNTS, _NEW_AMOUNTS = map(
    _MERCHANT_AMOUNTS.format, ("scored_txns", "batch_txns")
)

MERCHANT_AMOUNT_DRIFT = f"""
    WITH {drift_stats_ctes(_PAST_AMOUNTS, _NEW_AMOUNTS, "merchant_id")}
    SELECT merchant_id, n_base, n_cur, ks AS ks_statistic, wasserstein AS distance,
        distance >= 0.1 AS drifted
    FROM compared"""

CANDIDATE_DRIFT_EXPOSURE = f"""
    WITH {holdout_drift_stats_ctes("batch_txns")}
    SELECT run_id, model_name, count(*) AS features_measured,
        count(*) FILTER (wasserstein >= 0.1) AS drifted_features,
        sum(importance * wasserstein) / sum(importance) AS weighted_distance,
        sum(if(wasserstein >= 0.1, importance, 0)) / sum(importance) AS drifted_share
    FROM (SELECT run_id, model_name, unnest(importances, recursive := true) FROM training_runs)
    JOIN compared USING (model_name, feature)
    WHERE isfinite(importance) AND importance > 0
    GROUP BY run_id, model_name"""

_BASELINE_AND_CURRENT = f"""(
    SELECT true AS is_base, model_name, {FEATURES} FROM holdout_txns
    UNION ALL SELECT false, model_name, {FEATURES} FROM batch_txns)
    JOIN {STORED_FORESTS} USING (model_name)"""
_FOREST_KEY_COLUMNS = "model_name, model_version"

SCORE_DRIFT = f"""
    WITH RECURSIVE {forest_scoring_ctes(_BASELINE_AND_CURRENT)},
    scores AS (
        SELECT {_FOREST_KEY_COLUMNS}, is_base, prediction, 0 AS period, fraud_probability AS x
        FROM scored WHERE prediction IS NOT NULL),
    {drift_stats_ctes("(FROM scores WHERE is_base)", "(FROM scores WHERE NOT is_base)", _FOREST_KEY_COLUMNS)}
    SELECT {_FOREST_KEY_COLUMNS}, n_base, n_cur,
        avg(x) FILTER (is_base) AS mean_base, avg(x) FILTER (NOT is_base) AS mean_cur,
        100 * avg(prediction) FILTER (is_base) AS flagged_pct_base,
        100 * avg(prediction) FILTER (NOT is_base) AS flagged_pct_cur, ks AS ks_statistic
    FROM scores JOIN compared USING ({_FOREST_KEY_COLUMNS}) GROUP BY ALL"""

# Exact reference values for the two approximate queries.
EXACT_WASSERSTEIN_PER_BATCH = f"""
    WITH {holdout_drift_stats_ctes("scored_txns", "batch_id")}
    SELECT period AS batch_id, model_name, feature, n_base, n_cur, wasserstein AS distance
    FROM compared"""

EXACT_KS_PER_DAY = f"""
    WITH {holdout_drift_stats_ctes("scored_txns", "txn_ts::DATE")}
    SELECT model_name, period AS txn_date, feature, n_base, n_cur, ks AS statistic FROM compared"""
