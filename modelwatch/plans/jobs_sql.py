"""DuckDB SQL equivalents of the jobs in ``jobs`` that do not train a model."""

from modelwatch.plans.shared_sql import (
    SOURCE_SELECTION_CTES,
    CORE_METRICS,
    DECISION_OUTCOMES,
    FEATURE_HEADERS,
    PREDICTION_STATISTICS,
    IS_CHAMPION,
    HAS_LABEL_AND_PREDICTION,
    PASSES_GATE,
    PENDING_REQUESTS,
    BATCH_SCORING_CTES,
    SERVING_VERSIONS,
    STORED_FORESTS,
    DRIFT_TEST_CTES,
    UPLOAD_CTES,
    TREE_TRAVERSAL_CTES,
    all_metrics_by,
    drift_stats_ctes,
    holdout_drift_stats_ctes,
    forest_scoring_ctes,
    highest_version,
    live_degradation_ctes,
    nan_to_null,
    number,
    with_next_versions,
)

PREPARE_JOB = """
    WITH sizes AS (
        SELECT count(*) AS everything, count(*) FILTER (is_fraud IN (0, 1)) AS n,
            count(*) FILTER (is_fraud = 1) AS frauds, n - (n + 4) // 5 AS t,
            frauds * t // n + (frauds * t % n > (n - frauds) * t % n)::INT AS train_frauds
        FROM train_txns)
    SELECT unnest(['train', 'test', 'quarantine']) AS split,
        unnest([t, n - t, everything - n]) AS row_count,
        unnest([train_frauds, frauds - train_frauds, 0]) AS fraud_count, 29::BIGINT AS feature_count
    FROM sizes"""

EVALUATE_JOB = f"""
    WITH RECURSIVE {forest_scoring_ctes(f"holdout_txns JOIN {STORED_FORESTS} USING (model_name)")}
    SELECT model_name, model_version, positives + negatives AS test_rows,
        accuracy, "precision", recall, f1_score, roc_auc,
        if({PASSES_GATE}, 'passed', 'failed') AS status, status = 'passed' AS promotion_eligible
    FROM {all_metrics_by("scored", "model_name, model_version")}"""

_FIRST_FAILURE = f"""[
    name FOR name IN {CORE_METRICS}
    IF NOT coalesce({nan_to_null("metrics[name]")} >= 0.6::DOUBLE, false)][1]"""
_MEETS_MINIMUMS = f"{_FIRST_FAILURE} IS NULL"
_ELIGIBLE = f"{_MEETS_MINIMUMS} AND len(importances) >= 10"

REGISTER_JOB = f"""
    SELECT run_id, model_name, {_MEETS_MINIMUMS} AS registered, {_FIRST_FAILURE} AS failed_metric, version_no
    FROM training_runs LEFT JOIN (
        SELECT run_id, version_no
        FROM {with_next_versions(f"(FROM training_runs WHERE {_MEETS_MINIMUMS})")}) USING (run_id)"""


def _selection_ctes(
    gate_filter: str, champion_filter: str, default_score: str, promotion_rule: str
) -> str:
    """Build recursive CTEs ending in ``contests`` that compare candidates with the champion in order."""
    wins = "len([i FOR i IN [1, 2, 3, 4] IF scores[i] > champion_scores[i]])"
    losses = wins.replace(">", "<")
    promoted = f"(champion_version IS NULL OR {promotion_rule.format(wins=wins, losses=losses)})"
    return f"""
    candidates AS MATERIALIZED (
        SELECT run_id, model_name, turn, version_no, [metrics[m] FOR m IN {CORE_METRICS}] AS scores
        FROM {with_next_versions(f"(FROM training_runs WHERE {gate_filter})")}),
    reigns AS (
        SELECT model_name, turn, champion_version, champion_scores
        FROM candidates LEFT JOIN (
            SELECT model_name, max(version_no) AS champion_version,
                arg_max([coalesce({number("tags[m]")}, {default_score}) FOR m IN {CORE_METRICS}], version_no)
                    AS champion_scores
            FROM model_versions WHERE {champion_filter} GROUP BY ALL) USING (model_name)
        WHERE turn = 1
        UNION ALL
        SELECT model_name, turn + 1, if({promoted}, version_no, champion_version),
            if({promoted}, scores, champion_scores)
        FROM reigns JOIN candidates USING (model_name, turn)),
    contests AS (
        SELECT run_id, version_no, champion_version, {promoted} AS promoted,
            CASE WHEN champion_version IS NOT NULL THEN {wins} END AS wins,
            CASE WHEN champion_version IS NOT NULL THEN {losses} END AS losses
        FROM reigns JOIN candidates USING (model_name, turn))"""


SELECTION_JOB = f"""
    WITH RECURSIVE {_selection_ctes(_ELIGIBLE, IS_CHAMPION, "0", "false")}
    SELECT run_id, model_name,
        CASE WHEN version_no IS NULL THEN 'gate_failed' WHEN promoted THEN 'promoted'
            WHEN wins > losses THEN 'pending_approval' ELSE 'rejected' END AS status,
        version_no, champion_version, wins, losses
    FROM training_runs LEFT JOIN contests USING (run_id)"""

AUTO_PROMOTION_JOB = f"""
    WITH RECURSIVE {_selection_ctes(_ELIGIBLE, IS_CHAMPION, "0", "{wins} > {losses}")}
    SELECT run_id, model_name,
        CASE WHEN version_no IS NULL THEN 'gate_failed'
            WHEN champion_version IS NULL THEN 'initial_champion'
            WHEN promoted THEN 'auto_promotion' ELSE 'no_promotion' END AS action,
        version_no, champion_version
    FROM training_runs LEFT JOIN contests USING (run_id)"""

_HAS_CHAMPION_ROLE = "tags['role'] = 'champion'"

MAJORITY_SELECTION_JOB = f"""
    WITH RECURSIVE {_selection_ctes(_MEETS_MINIMUMS, _HAS_CHAMPION_ROLE, "NULL", "{wins} >= 3")}
    SELECT run_id, model_name,
        CASE promoted WHEN true THEN 'promoted' WHEN false THEN 'rejected' ELSE 'aborted' END
            AS status,
        version_no, champion_version, wins
    FROM training_runs LEFT JOIN contests USING (run_id)"""

APPROVAL_DECISION_JOB = f"""
    SELECT decision_id, approval_id, model_name, outcome, promoted_version, archived_version,
        effective AND 1 = row_number() OVER (
            PARTITION BY approval_id, effective ORDER BY decided_at DESC, decision_id DESC) AS is_final
    FROM (SELECT *, outcome IN ('approved', 'rejected') AS effective FROM {DECISION_OUTCOMES})"""

INFERENCE_JOB = f"""
    WITH RECURSIVE {BATCH_SCORING_CTES}
    SELECT batch_id, model_name, model_version, count(*) AS batch_size,
        count(prediction) AS scored_rows, {PREDICTION_STATISTICS},
        count(*) FILTER ({HAS_LABEL_AND_PREDICTION}) > 0 AS has_ground_truth,
        avg((is_fraud = prediction)::INT) FILTER ({HAS_LABEL_AND_PREDICTION}) AS accuracy
    FROM scored GROUP BY ALL"""

_ROLE_SERVED = (
    f"batch_txns JOIN {highest_version(_HAS_CHAMPION_ROLE)} USING (model_name)"
)

ROLE_CHAMPION_INFERENCE_JOB = f"""
    WITH RECURSIVE {forest_scoring_ctes(_ROLE_SERVED)},
    classes AS (
        SELECT model_name, class_no, model_version::BIGINT AS version_no,
            count(*) FILTER (prediction = class_no) AS predicted_rows,
            count(*) FILTER (is_fraud = class_no) AS support,
            count(*) FILTER (prediction = class_no AND is_fraud IN (0, 1)) AS claimed,
            count(*) FILTER (prediction = class_no AND is_fraud = class_no) AS hits,
            CASE WHEN bool_or(is_fraud IN (0, 1)) THEN 0 END AS fallback
        FROM (SELECT *, unnest([0, 1]) AS class_no FROM scored WHERE prediction IS NOT NULL)
        GROUP BY ALL)
    SELECT model_name, class_no, version_no, predicted_rows, support,
        coalesce(hits / nullif(claimed, 0), fallback) AS "precision",
        coalesce(hits / nullif(support, 0), fallback) AS recall,
        coalesce(2 * hits / nullif(claimed + support, 0), fallback) AS f1_score
    FROM classes"""

DRIFT_REPORT_JOB = f"""
    WITH {holdout_drift_stats_ctes("scored_txns")}, {DRIFT_TEST_CTES}
    SELECT model_name, feature, n_base, n_cur, test_name, statistic, drifted,
        avg(drifted::INT) OVER (PARTITION BY model_name) >= 0.5 AS dataset_drift
    FROM tested"""

MONITORING_JOB = f"""
    WITH {holdout_drift_stats_ctes("scored_txns")}, {DRIFT_TEST_CTES}, {live_degradation_ctes("scored_txns")}
    SELECT model_name, batch_rows, fraud_predictions, coalesce(n, 0) AS baseline_rows,
        coalesce(moved, 0) AS drifted_features,
        CASE degraded WHEN true THEN 'triggered' WHEN false THEN 'not_needed' ELSE 'unchecked' END
            AS retraining
    FROM (SELECT model_name, count(*) AS batch_rows, {PREDICTION_STATISTICS} FROM scored_txns GROUP BY ALL)
    LEFT JOIN (SELECT model_name, count(*) AS n FROM holdout_txns GROUP BY ALL) USING (model_name)
    LEFT JOIN (SELECT model_name, count(*) AS moved FROM tested WHERE drifted GROUP BY ALL)
        USING (model_name)
    LEFT JOIN verdicts USING (model_name)"""

FALLBACK_PREPARE_JOB = f"""
    WITH {UPLOAD_CTES}, {SOURCE_SELECTION_CTES},
    counts AS (
        SELECT file_name, file_id, records, header, count(*) FILTER (missing) AS missing_cells,
            count(*) FILTER (column_name = 'Class' AND x IN (0, 1)) AS n,
            count(*) FILTER (column_name = 'Class' AND x = 1) AS frauds
        FROM chosen LEFT JOIN cells USING (file_id) GROUP BY ALL)
    SELECT file_name,
        CASE WHEN file_name NOT LIKE '%.csv' THEN 'unsupported_format'
            WHEN file_id IS NULL THEN 'unreadable'
            WHEN NOT list_contains(header, 'Class') THEN 'no_target'
            WHEN least(frauds, n - frauds) < 2 OR n < 6 THEN 'too_few_rows' ELSE 'prepared' END AS status,
        file_id, records, missing_cells,
        len([name FOR name IN header IF name NOT IN ('ID', 'Time', 'Class')]) AS feature_count,
        CASE WHEN status = 'prepared' THEN n - (n + 4) // 5 END AS train_size, n - train_size AS test_size,
        (2 * frauds * train_size + n - 1) // (2 * n) AS train_frauds, frauds - train_frauds AS test_frauds
    FROM (SELECT DISTINCT file_name FROM files) LEFT JOIN counts USING (file_name)"""

APPROVAL_REVIEW_JOB = f"""
    WITH tagged AS (
        SELECT model_name, version_no, metric, coalesce({number("tags[metric]")}, 0) AS x
        FROM (SELECT *, unnest({CORE_METRICS}) AS metric FROM model_versions)),
    asked AS (SELECT *, unnest({CORE_METRICS}) AS metric FROM {PENDING_REQUESTS}),
    known AS (
        SELECT approval_id, metric, challenger_value, champion_value,
            challenger_value - champion_value AS delta
        FROM asked
        JOIN tagged AS one (model_name, challenger_version, metric, challenger_value)
            USING (model_name, challenger_version, metric)
        JOIN tagged AS other (model_name, champion_version, metric, champion_value)
            USING (model_name, champion_version, metric))
    SELECT approval_id, metric, model_name, challenger_version, champion_version,
        challenger_value, champion_value, delta,
        CASE sign(delta) WHEN 1 THEN 'MODEL1' WHEN -1 THEN 'MODEL2' WHEN 0 THEN 'TIE' END AS better,
        CASE WHEN delta IS NULL THEN 'UNKNOWN_VERSION'
            WHEN sum(sign(delta)) OVER (PARTITION BY approval_id) > 0 THEN 'PROMOTE'
            ELSE 'REJECT' END AS recommendation
    FROM asked LEFT JOIN known USING (approval_id, metric)"""

OWN_COLUMNS_DRIFT_JOB = f"""
    WITH {UPLOAD_CTES},
    halves AS (
        SELECT file_id, model_name,
            row_number() OVER (PARTITION BY model_name ORDER BY file_id)
                <= count(*) OVER (PARTITION BY model_name) // 2 AS is_base
        FROM files),
    numbers AS (
        SELECT model_name, column_name, is_base, 0 AS period, x FROM cells JOIN halves USING (file_id)
        WHERE isfinite(x) AND column_name NOT IN ('Class', 'prediction', 'fraud_probability')),
    {drift_stats_ctes("(FROM numbers WHERE is_base)", "(FROM numbers WHERE NOT is_base)", "model_name, column_name")},
    {DRIFT_TEST_CTES}
    SELECT model_name, column_name, n_base, n_cur, test_name, statistic, drifted,
        avg(drifted::INT) OVER (PARTITION BY model_name) >= 0.5 AS dataset_drift
    FROM tested"""

OWN_FEATURES_EVALUATE_JOB = f"""
    WITH RECURSIVE {UPLOAD_CTES},
    forests AS (
        SELECT model_name, model_version, list_distinct(list(feature)) AS features
        FROM forest_nodes GROUP BY ALL),
    suitable AS (
        SELECT file_id, model_name, model_version, features,
            [list_position([lower(h) FOR h IN header], lower(f)) FOR f IN features] AS places
        FROM files JOIN forests USING (model_name)
        WHERE list_contains(header, 'Class')
            AND list_has_all([lower(h) FOR h IN header], [lower(f) FOR f IN features])),
    records AS (
        SELECT file_id, list(x ORDER BY column_no) AS numbers,
            max(x) FILTER (column_name = 'Class') AS is_fraud
        FROM cells GROUP BY file_id, line_no),
    unscored AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, true AS scorable, *
        FROM (SELECT *, [numbers[place] FOR place IN places] AS xs FROM records JOIN suitable USING (file_id))
        WHERE is_fraud IN (0, 1) AND list_count(xs) = len(xs)),
    forest_inputs AS MATERIALIZED (SELECT row_id, unnest(features) AS feature, unnest(xs) AS x FROM unscored),
    {TREE_TRAVERSAL_CTES}
    SELECT model_name, model_version, len(features) AS feature_count, coalesce(n, 0) AS test_files,
        coalesce(positives + negatives, 0) AS test_rows, accuracy, "precision", recall, f1_score, roc_auc,
        CASE WHEN test_rows = 0 THEN 'no_test_data'
            WHEN {PASSES_GATE} AND feature_count >= 10 THEN 'passed' ELSE 'failed' END AS status
    FROM forests
    LEFT JOIN (SELECT model_name, model_version, count(*) AS n FROM suitable GROUP BY ALL)
        USING (model_name, model_version)
    LEFT JOIN {all_metrics_by("scored", "model_name, model_version")} USING (model_name, model_version)"""

MIXED_BATCH_INFERENCE_JOB = f"""
    WITH RECURSIVE {UPLOAD_CTES},
    unscored AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, *
        FROM (
            SELECT file_id, line_no,
                count(x) FILTER (list_contains({FEATURE_HEADERS}, column_name)) = 29 AS scorable
            FROM cells GROUP BY ALL)
        JOIN (FROM files JOIN {SERVING_VERSIONS} USING (model_name) WHERE has_features) USING (file_id)),
    forest_inputs AS MATERIALIZED (
        SELECT row_id, lower(column_name) AS feature, x FROM cells JOIN unscored USING (file_id, line_no)
        WHERE list_contains({FEATURE_HEADERS}, column_name)),
    {TREE_TRAVERSAL_CTES},
    written AS (
        SELECT file_id, column_name, cell, missing, x FROM cells SEMI JOIN unscored USING (file_id)
        WHERE column_name NOT IN ('prediction', 'fraud_probability')
        UNION ALL
        SELECT file_id, unnest(['prediction', 'fraud_probability']), NULL, prediction IS NULL,
            unnest([prediction, fraud_probability])
        FROM scored)
    SELECT file_id, column_name,
        list_position(
            header || [s FOR s IN ['prediction', 'fraud_probability'] IF NOT list_contains(header, s)],
            column_name)::BIGINT AS column_no,
        CASE WHEN column_name = 'prediction' THEN 'bigint'
            WHEN bool_or(NOT missing AND x IS NULL) THEN 'string'
            WHEN bool_and(coalesce(regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                AND try_cast(cell AS BIGINT) IS NOT NULL, false)) THEN 'bigint'
            ELSE 'double' END AS column_type,
        count(*) FILTER (NOT missing) AS filled_cells,
        CASE WHEN column_type <> 'string' THEN coalesce(sum(abs(x)), 0) END AS abs_sum,
        CASE WHEN column_type = 'string' THEN (sum(length(cell)) FILTER (NOT missing))::BIGINT END
            AS text_length
    FROM written JOIN files USING (file_id) GROUP BY file_id, column_name, header"""
