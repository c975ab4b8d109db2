"""DuckDB SQL reference implementations of the ``governance`` queries."""

from modelwatch.plans.shared_sql import (
    APPROVAL_RECORDS,
    CORE_METRICS,
    DECISION_OUTCOMES,
    IS_CHALLENGER,
    IS_CHAMPION,
    PENDING_REQUESTS,
    VALID_DECISIONS,
    nan_to_null,
    number,
    with_next_versions,
)

THRESHOLD_CHECK = f"""
    SELECT run_id, policy_name, metric, {nan_to_null("metrics[metric]")} AS metric_value,
        coalesce({nan_to_null("minimum")}, 0) AS threshold, metric_value - threshold AS delta,
        coalesce(metric_value >= threshold, false) AS passed,
        bool_and(passed) OVER (PARTITION BY run_id, policy_name) AS all_passed
    FROM training_runs, (
        SELECT policy_name, unnest(map_keys(minimums)) AS metric,
            unnest(map_values(minimums)) AS minimum
        FROM gate_policies)"""

EXPLAINABILITY_CHECK = f"""
    WITH entries AS (
        SELECT run_id, unnest(importances, recursive := true),
            generate_subscripts(importances, 1) AS listed
        FROM training_runs)
    SELECT run_id, count(listed) AS features_tracked, features_tracked >= 10 AS passed,
        coalesce(array_to_string(
            list(feature ORDER BY {nan_to_null("importance")} DESC NULLS LAST, listed)[:5], ','), '')
            AS top_features
    FROM training_runs LEFT JOIN entries USING (run_id) GROUP BY run_id"""

PROMOTION_GATES = f"""
    WITH checks AS (
        SELECT *, coalesce(all_passed, true) AS accurate,
            coalesce(len(importances), 0) >= 10 AS explained
        FROM (FROM training_runs, gate_policies)
        LEFT JOIN (SELECT DISTINCT run_id, policy_name, all_passed FROM ({THRESHOLD_CHECK}))
            USING (run_id, policy_name))
    SELECT run_id, policy_name, if(accurate AND explained, 'passed', 'failed') AS status,
        accurate OR require_metrics IS NOT TRUE AS metrics_gate,
        explained OR require_explainability IS NOT TRUE AS explainability_gate,
        coalesce(require_approval, true) AS manual_approval,
        metrics_gate AND explainability_gate AS promotion_eligible,
        promotion_eligible AND NOT manual_approval AS auto_promotable
    FROM checks"""

_CHALLENGER_CHAMPION_PAIRS = f"""(
    SELECT model_name, challenger_version, metric, champion_version,
        {number("challenger_tags[metric]")} AS challenger, {number("champion_tags[metric]")} AS champion
    FROM (
        SELECT model_name, version_no AS challenger_version, tags AS challenger_tags,
            unnest({CORE_METRICS}) AS metric
        FROM model_versions WHERE {IS_CHALLENGER})
    JOIN (
        SELECT model_name, max(version_no) AS champion_version,
            arg_max(tags, version_no) AS champion_tags
        FROM model_versions WHERE {IS_CHAMPION} GROUP BY ALL) USING (model_name))"""

MODEL_COMPARE = f"""
    SELECT model_name, challenger_version, metric, champion_version,
        coalesce(challenger, 0) AS challenger_value, coalesce(champion, 0) AS champion_value,
        challenger_value - champion_value AS delta,
        CASE WHEN delta > 0 THEN 'MODEL1' WHEN delta < 0 THEN 'MODEL2' ELSE 'TIE' END AS better
    FROM {_CHALLENGER_CHAMPION_PAIRS}"""

PROMOTION_VOTES = f"""
    SELECT model_name, challenger_version, champion_version,
        count(*) FILTER (coalesce(challenger, 0) > coalesce(champion, 0)) AS wins,
        count(*) FILTER (coalesce(challenger, 0) < coalesce(champion, 0)) AS losses,
        count(*) FILTER (challenger > champion) AS known_wins,
        wins > losses AS plurality_promotes, known_wins >= 3 AS majority_promotes,
        plurality_promotes = majority_promotes AS rules_agree
    FROM {_CHALLENGER_CHAMPION_PAIRS} GROUP BY model_name, challenger_version, champion_version"""

PROMOTION_DECISION = f"""
    WITH actions AS (
        SELECT model_name, challenger_version, champion_version, policy_name,
            CASE WHEN require_metrics AND 0 < len([
                    rule FOR rule IN map_entries(minimums) IF NOT coalesce(
                        {number("tags[rule.key]")} >= coalesce({nan_to_null("rule.value")}, 0), false)])
                    THEN 'gate_failed'
                WHEN champion_version IS NULL THEN 'initial_champion'
                WHEN NOT plurality_promotes THEN 'no_promotion'
                WHEN NOT require_approval THEN 'auto_promotion'
                ELSE 'awaiting_human_review' END AS action
        FROM gate_policies, (
            SELECT model_name, version_no AS challenger_version, tags
            FROM model_versions WHERE {IS_CHALLENGER})
        LEFT JOIN ({PROMOTION_VOTES}) USING (model_name, challenger_version))
    SELECT * EXCLUDE (action),
        CASE action WHEN 'gate_failed' THEN action WHEN 'no_promotion' THEN 'rejected'
            WHEN 'awaiting_human_review' THEN 'pending_approval' ELSE 'promoted' END AS status,
        action
    FROM actions"""

VERSION_ASSIGN = f"""
    WITH settings AS (
        SELECT run_id, 1 AS layer, unnest(['role', 'status', 'framework']) AS tag,
            unnest(['challenger', 'staging', 'any']) AS content
        FROM training_runs
        UNION ALL
        SELECT run_id, 2, unnest(map_keys(metrics)),
            coalesce(unnest(map_values(metrics))::VARCHAR, 'null')
        FROM training_runs
        UNION ALL
        SELECT run_id, 3, unnest(map_keys(custom_tags)), unnest(map_values(custom_tags))
        FROM training_runs),
    final_tags AS (
        SELECT run_id, map(list(tag), list(content)) AS tags
        FROM (
            SELECT run_id, tag, arg_max(content, layer) AS content
            FROM settings WHERE content IS NOT NULL GROUP BY ALL)
        GROUP BY run_id)
    SELECT run_id, model_name, version_no, tags['role'] AS role, tags['status'] AS status,
        cardinality(tags)::BIGINT AS tag_count, {number("tags['recall']")} AS recall
    FROM {with_next_versions("training_runs")} JOIN final_tags USING (run_id)"""

VERSION_FILTER = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS filter_name, model_name, version_no, tags['role'] AS role,
        tags['status'] AS status
    FROM model_versions WHERE {condition}"""
    for name, condition in {
        "all": "true",
        "champions": "role = 'champion'",
        "in_production": "status = 'production'",
        "staged_challengers": IS_CHALLENGER,
        "archived": "status = 'archived'",
    }.items()
)

CURRENT_CHAMPION = f"""
    SELECT model_name, count(*) AS version_count, count(*) FILTER ({IS_CHAMPION}) AS champion_count,
        max(version_no) FILTER ({IS_CHAMPION}) AS champion_version,
        max(version_no) FILTER (tags['role'] = 'champion') AS role_only_version
    FROM model_versions GROUP BY model_name"""

APPLY_TRANSITIONS = f"""
    WITH touched AS (
        SELECT model_name, version_no,
            last(promoted ORDER BY decided_at, decision_id, promoted) AS reigns,
            last(approval_id ORDER BY decided_at, decision_id) FILTER (promoted) AS approved_in,
            last(decision_id ORDER BY decided_at, decision_id) AS last_decision_id
        FROM (
            SELECT *, unnest([archived_version, promoted_version]) AS version_no,
                unnest([false, true]) AS promoted
            FROM {DECISION_OUTCOMES})
        GROUP BY ALL)
    SELECT model_name, version_no,
        CASE reigns WHEN true THEN 'champion' WHEN false THEN 'archived' ELSE tags['role'] END AS role,
        CASE reigns WHEN true THEN 'production' WHEN false THEN 'archived' ELSE tags['status'] END
            AS status,
        coalesce(approved_in, tags['approval_id']) AS approval_id, last_decision_id
    FROM model_versions LEFT JOIN touched USING (model_name, version_no)"""

APPROVAL_STATE = f"""
    SELECT approval_id, model_name, status, approved_by, approval_comments, updated_at, decision_count
    FROM {APPROVAL_RECORDS}"""

APPROVAL_AUDIT = f"""
    SELECT approval_id, model_name,
        row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, approval_id) AS place,
        challenger_version, created_at, status,
        status = 'pending' AND created_at + INTERVAL 24 HOUR < TIMESTAMP '2025-04-21' AS overdue
    FROM {APPROVAL_RECORDS}"""

AUDIT_TRAIL = f"""
    WITH scores AS (SELECT model_name, version_no, {number("tags['f1_score']")} AS f1 FROM model_versions),
    asked AS (
        SELECT *, challenger_f1 - champion_f1 AS f1_delta
        FROM {PENDING_REQUESTS}
        LEFT JOIN scores AS a(model_name, challenger_version, challenger_f1)
            USING (model_name, challenger_version)
        LEFT JOIN scores AS b(model_name, champion_version, champion_f1)
            USING (model_name, champion_version)),
    happenings AS (
        SELECT model_name, registered_at AS event_at, 1 AS kind, 'registered' AS action, version_no,
            version_no AS tie_number
        FROM model_versions
        UNION ALL BY NAME
        SELECT model_name, created_at AS event_at, 2 AS kind, 'requested' AS action,
            challenger_version AS version_no, approval_id, requester_email AS actor, f1_delta
        FROM asked
        UNION ALL BY NAME
        SELECT model_name, decided_at AS event_at, 3 AS kind, verdict AS action,
            challenger_version AS version_no, approval_id, approver_email AS actor, f1_delta,
            decision_id AS tie_number
        FROM asked JOIN {VALID_DECISIONS} USING (approval_id))
    SELECT model_name,
        row_number() OVER (
            PARTITION BY model_name ORDER BY event_at, kind, tie_number, approval_id) AS seq,
        event_at, action, version_no, approval_id, actor, f1_delta
    FROM happenings"""
