"""Expected final results of the ``streams`` jobs, computed over their full input in DuckDB SQL."""

from modelwatch.plans.scoring_sql import BATCH_SCORE
from modelwatch.plans.shared_sql import (
    APPROVAL_RECORDS,
    DECISION_OUTCOMES,
    PREDICTION_STATISTICS,
    IS_CHAMPION,
    HAS_LABEL_AND_PREDICTION,
    MISSING_FEATURE_COUNT,
    PASSES_GATE,
    SIX_HOUR_WINDOW,
    STORED_FORESTS,
    DRIFT_TEST_CTES,
    holdout_drift_stats_ctes,
    forest_scoring_ctes,
    metric_change_ctes,
    metrics_by,
)

STREAM_SCORE = BATCH_SCORE

STREAM_CHAMPION_SWAP = f"""
    WITH RECURSIVE moments AS (SELECT DISTINCT model_name, received_at FROM batch_txns),
    stages AS MATERIALIZED (
        SELECT model_name, version_no, {IS_CHAMPION} AS reigning, '-infinity'::TIMESTAMP AS since,
            0::BIGINT AS decision_id
        FROM model_versions
        UNION ALL
        SELECT model_name, unnest([archived_version, promoted_version]), unnest([false, true]),
            decided_at, decision_id
        FROM {DECISION_OUTCOMES}),
    states AS MATERIALIZED (
        SELECT model_name, received_at, version_no,
            last(reigning ORDER BY since, decision_id, reigning) AS reigns
        FROM moments JOIN stages USING (model_name) WHERE since <= received_at
        GROUP BY model_name, received_at, version_no),
    serving AS MATERIALIZED (
        SELECT model_name, received_at,
            arg_min(model_version, model_version = 'local') AS model_version
        FROM moments JOIN {STORED_FORESTS} USING (model_name)
        LEFT JOIN (
            SELECT model_name, received_at, max(version_no)::VARCHAR AS champion
            FROM states WHERE reigns GROUP BY ALL) USING (model_name, received_at)
        WHERE model_version IN ('local', champion) GROUP BY ALL),
    {forest_scoring_ctes("batch_txns LEFT JOIN serving USING (model_name, received_at)")}
    SELECT txn_id, batch_id, model_name, received_at, model_version, prediction, fraud_probability
    FROM scored"""

STREAM_MONITOR = f"""
    SELECT model_name, {SIX_HOUR_WINDOW} AS window_start, count(*) AS row_count, {PREDICTION_STATISTICS},
        avg(fraud_probability) FILTER (isfinite(fraud_probability)) AS avg_fraud_probability,
        sum({MISSING_FEATURE_COUNT})::BIGINT AS missing_cells
    FROM scored_txns WHERE txn_ts IS NOT NULL GROUP BY ALL"""

STREAM_METRICS = f"""
    SELECT * EXCLUDE (latest), {PASSES_GATE} AS passed, latest AS last_scored_at
    FROM {metrics_by("scored_txns", "model_name, model_version")}
    JOIN (
        SELECT model_name, model_version, max(scored_at) AS latest
        FROM scored_txns WHERE {HAS_LABEL_AND_PREDICTION} GROUP BY ALL) USING (model_name, model_version)"""

STREAM_DRIFT = f"""
    WITH {holdout_drift_stats_ctes("scored_txns", SIX_HOUR_WINDOW)}, {DRIFT_TEST_CTES}
    SELECT model_name, period AS window_start, count(*) AS features_compared,
        count(*) FILTER (drifted) AS drifted_features,
        2 * drifted_features >= features_compared AS dataset_drift
    FROM tested GROUP BY model_name, period"""

STREAM_DEGRADATION = f"""
    WITH {metric_change_ctes(3)}
    SELECT record_id, model_name, primary_change, mean_change, reason
    FROM verdicts WHERE status = 'triggered'"""

STREAM_APPROVALS = f"""
    SELECT approval_id, model_name, status, approved_by, updated_at, decision_count, answered_in_time
    FROM {APPROVAL_RECORDS}"""
