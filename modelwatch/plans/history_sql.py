"""DuckDB SQL reference implementations of the ``history`` queries."""

from modelwatch.plans.shared_sql import (
    CORE_METRICS,
    HAS_LABEL_AND_PREDICTION,
    WEEK_START,
    all_metrics_by,
    metric_change_ctes,
    metrics_by,
    nan_to_null,
    number,
)

METRIC_CHANGES = f"WITH {metric_change_ctes(5)} SELECT *, percentage_change < -5 AS degraded FROM changes"

DEGRADATION_VERDICT = f"WITH {metric_change_ctes(5)} SELECT * FROM verdicts"

_FIVE_METRICS = 'accuracy, "precision", recall, f1_score, roc_auc'
_RECORDED_METRICS = ", ".join(
    nan_to_null(f"metrics['{name}']") for name in [*CORE_METRICS, "roc_auc"]
)

METRIC_HISTORY_APPEND = f"""
    WITH daily AS (
        SELECT *,
            max(scored_at) OVER (PARTITION BY model_name, model_version, scored_at::DATE) AS recorded_at
        FROM scored_txns WHERE {HAS_LABEL_AND_PREDICTION} AND isfinite(fraud_probability)),
    appended AS (
        SELECT model_name, NULL AS record_id, recorded_at, model_version, 'production' AS environment,
            {_FIVE_METRICS}
        FROM {all_metrics_by("daily", "model_name, model_version, recorded_at")}
        UNION ALL
        SELECT model_name, record_id, recorded_at, model_version, environment, {_RECORDED_METRICS}
        FROM metric_history)
    SELECT model_name,
        row_number() OVER (
            PARTITION BY model_name ORDER BY record_id NULLS LAST, recorded_at, model_version) AS seq,
        recorded_at, model_version, environment, {_FIVE_METRICS}, record_id IS NULL AS is_new
    FROM appended"""


def _weekly_change(metric: str) -> str:
    baseline = f'avg("{metric}") OVER earlier'
    pct_change = f'coalesce(("{metric}" - {baseline}) / nullif({baseline}, 0) * 100, 0)'
    return f"CASE WHEN count(*) OVER earlier = 3 THEN {pct_change} END"


LIVE_DEGRADATION = f"""
    WITH weekly AS (SELECT *, {WEEK_START} AS week_start FROM scored_txns WHERE txn_ts IS NOT NULL)
    SELECT model_name, week_start, accuracy, "precision", recall, f1_score,
        {_weekly_change("f1_score")} AS f1_change,
        ({" + ".join(map(_weekly_change, CORE_METRICS))}) / 4 AS mean_change,
        CASE WHEN f1_change IS NULL THEN 'insufficient_history'
            WHEN round(least(f1_change, mean_change), 9) < -5 THEN 'triggered'
            ELSE 'not_needed' END AS status
    FROM {metrics_by("weekly", "model_name, week_start")}
    WINDOW earlier AS (
        PARTITION BY model_name ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"""

REGISTERED_VS_LIVE = f"""
    SELECT model_name, model_version, metric, live_value,
        {number("tags[metric]")} AS registered_value,
        CASE WHEN registered_value > 0 THEN (live_value - registered_value) / registered_value * 100
            WHEN registered_value <= 0 THEN 0 END AS percentage_change,
        coalesce(round(percentage_change, 9) < -5, false) AS degraded
    FROM (
        SELECT model_name, model_version, unnest({CORE_METRICS}) AS metric,
            unnest([accuracy, "precision", recall, f1_score]) AS live_value
        FROM {metrics_by("scored_txns", "model_name, model_version")})
    LEFT JOIN (SELECT model_name, version_no::VARCHAR AS model_version, tags FROM model_versions)
        USING (model_name, model_version)"""
