"""Expected results of the ``storage`` queries, computed from their inputs in DuckDB SQL."""

from modelwatch.plans.shared_sql import FEATURES, MISSING_FEATURE_COUNT

SPLIT_SINK = " UNION ALL ".join(
    f"""
    SELECT '{split}' AS split, unnest(['binary', 'csv']) AS copy_kind, count(*) AS row_count,
        count(*) FILTER (is_fraud = 1) AS fraud_count, sum({MISSING_FEATURE_COUNT})::BIGINT AS missing_cells,
        sum(len([x FOR x IN [{FEATURES}] IF isinf(x)]))::BIGINT AS infinite_cells,
        sum(list_sum([abs(x) FOR x IN [{FEATURES}] IF isfinite(x)])) AS abs_sum
    FROM {table}"""
    for split, table in (("train", "train_txns"), ("test", "holdout_txns"))
)

PREDICTIONS_SINK = f"""
    SELECT batch_id, model_name, count(*) AS row_count,
        count(*) FILTER (prediction = 1) AS fraud_predictions,
        coalesce(sum(fraud_probability) FILTER (isfinite(fraud_probability)), 0) AS probability_sum,
        sum({MISSING_FEATURE_COUNT})::BIGINT AS missing_cells, max(txn_ts) AS last_txn_ts
    FROM scored_txns GROUP BY ALL"""

REPORT_JSON = """
    SELECT run_id, section, entry_name, model_name, CASE WHEN isfinite(x) THEN x END AS entry_value
    FROM (
        SELECT run_id, model_name, 'metrics' AS section,
            unnest(map_keys(metrics)) AS entry_name, unnest(map_values(metrics)) AS x
        FROM training_runs
        UNION ALL
        SELECT run_id, model_name, 'feature_importance', unnest(importances, recursive := true)
        FROM training_runs)"""
