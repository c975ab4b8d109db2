"""DuckDB SQL equivalents of the queries in ``performance``."""

from modelwatch.plans.shared_sql import (
    CORE_METRICS,
    HAS_LABEL_AND_PREDICTION,
    PASSES_GATE,
    WEEK_START,
    all_metrics_by,
    metrics_by,
    nan_to_null,
    roc_auc_by,
)

BINARY_METRICS = (
    f"SELECT * FROM {metrics_by('scored_txns', 'model_name, model_version')}"
)

ROC_AUC = f"SELECT * FROM {roc_auc_by('scored_txns', 'model_name, model_version')}"

CONFUSION_MATRIX = f"""
    WITH counts AS (
        SELECT model_name, model_version, is_fraud AS actual, prediction AS predicted, count(*) AS n
        FROM scored_txns WHERE {HAS_LABEL_AND_PREDICTION} GROUP BY ALL),
    classes AS (
        SELECT DISTINCT model_name, model_version, unnest([actual, predicted]) AS label FROM counts)
    SELECT model_name, model_version, actual, predicted, coalesce(n, 0) AS row_count
    FROM (SELECT * RENAME (label AS actual) FROM classes)
    JOIN (SELECT * RENAME (label AS predicted) FROM classes) USING (model_name, model_version)
    LEFT JOIN counts USING (model_name, model_version, actual, predicted)"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT batch_id, label, count(*) FILTER (is_fraud = label) AS n,
            count(*) FILTER (prediction = label) AS claimed,
            count(*) FILTER (is_fraud = label AND prediction = label) AS hits,
            coalesce(hits / nullif(claimed, 0), 0) AS p, coalesce(hits / nullif(n, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, unnest([0, 1]) AS label FROM scored_txns WHERE {HAS_LABEL_AND_PREDICTION})
        GROUP BY batch_id, label HAVING n + claimed > 0)
    SELECT batch_id, label::VARCHAR AS entry_name, p AS "precision", r AS recall, f AS f1_score,
        n AS support
    FROM classes
    UNION ALL
    SELECT batch_id, 'accuracy', sum(hits) / sum(n) AS share, share, share, sum(n)::BIGINT
    FROM classes GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
    FROM classes GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
        sum(n)::BIGINT
    FROM classes GROUP BY batch_id"""

PREDICTION_COUNTS = """
    SELECT model_name, model_version, prediction, count(*) AS row_count,
        row_number() OVER (
            PARTITION BY model_name, model_version ORDER BY count(*) DESC, prediction) AS place
    FROM scored_txns WHERE prediction IS NOT NULL
    GROUP BY model_name, model_version, prediction"""

_PREDICTIONS_BY_CUTOFF = """(
    SELECT *, (fraud_probability > cutoff_pct / 100)::INT AS prediction
    FROM (
        SELECT model_name, is_fraud, fraud_probability, unnest(range(101)) AS cutoff_pct
        FROM scored_txns WHERE isfinite(fraud_probability)))"""

CUTOFF_SWEEP = f"""
    SELECT *, {PASSES_GATE} AS passed FROM {metrics_by(_PREDICTIONS_BY_CUTOFF, "model_name, cutoff_pct")}"""

MERCHANT_METRICS = f"""
    SELECT merchant_id, positives + negatives AS row_count, positives AS fraud_count,
        accuracy, "precision", recall, f1_score, roc_auc, {PASSES_GATE} AS passed
    FROM {all_metrics_by("scored_txns", "merchant_id")}"""

_VERSION_PAIR_KEYS = "model_name, model_version, shadow_version"
_SHADOW_WINS = " + ".join(
    f'(shadow."{m}" > served."{m}")::BIGINT' for m in CORE_METRICS
)

SHADOW_COMPARE = f"""
    WITH shadowed AS (
        FROM scored_txns WHERE shadow_version IS NOT NULL AND {HAS_LABEL_AND_PREDICTION} AND shadow_prediction IN (0, 1)),
    as_shadow AS (SELECT * REPLACE (shadow_prediction AS prediction) FROM shadowed)
    SELECT {_VERSION_PAIR_KEYS}, row_count, disagreements,
        served.f1_score AS champion_f1, shadow.f1_score AS shadow_f1,
        {_SHADOW_WINS} AS wins, {_SHADOW_WINS.replace(">", "<")} AS losses,
        if(wins > losses AND passed, 'PROMOTE', 'REJECT') AS recommendation
    FROM (
        SELECT {_VERSION_PAIR_KEYS}, count(*) AS row_count,
            count(*) FILTER (prediction <> shadow_prediction) AS disagreements
        FROM shadowed GROUP BY ALL)
    JOIN {metrics_by("shadowed", _VERSION_PAIR_KEYS)} AS served USING ({_VERSION_PAIR_KEYS})
    JOIN (SELECT *, {PASSES_GATE} AS passed FROM {metrics_by("as_shadow", _VERSION_PAIR_KEYS)}) AS shadow
        USING ({_VERSION_PAIR_KEYS})"""

WEEKLY_GATE_CHECK = f"""
    WITH weekly AS (SELECT *, {WEEK_START} AS week_start FROM scored_txns),
    measured AS (
        SELECT model_name, week_start, positives + negatives AS row_count,
            MAP({CORE_METRICS + ["roc_auc"]}, [accuracy, "precision", recall, f1_score, roc_auc]) AS live
        FROM {all_metrics_by("weekly", "model_name, week_start")})
    SELECT model_name, week_start, policy_name, row_count,
        coalesce(array_to_string(list_sort([
            rule.key FOR rule IN map_entries(minimums)
            IF NOT coalesce(
                round(live[rule.key], 9) >= coalesce({nan_to_null("rule.value")}, 0), false)]), ','), '')
            AS failed_metrics,
        failed_metrics = '' AS passed
    FROM measured, gate_policies"""
