"""DuckDB SQL equivalents of the queries in ``scoring`` that use stored forests."""

from modelwatch.plans.shared_sql import (
    FEATURE_NAMES,
    IS_CHALLENGER,
    IS_CHAMPION,
    BATCH_SCORING_CTES,
    STORED_FORESTS,
    forest_scoring_ctes,
    highest_version,
)

BATCH_SCORE = f"""
    WITH RECURSIVE {BATCH_SCORING_CTES}
    SELECT txn_id, batch_id, model_name, model_version, prediction, fraud_probability FROM scored"""

SHADOW_SCORE = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS pair, * FROM batch_txns),
    roles AS (
        SELECT *, true AS serves FROM {highest_version(IS_CHAMPION)}
        UNION ALL SELECT *, false FROM {highest_version(IS_CHALLENGER)}),
    {forest_scoring_ctes("numbered JOIN roles USING (model_name)")}
    SELECT champion.txn_id, champion.model_name,
        champion.model_version::BIGINT AS champion_version,
        challenger.model_version::BIGINT AS challenger_version,
        champion.fraud_probability AS champion_probability,
        challenger.fraud_probability AS challenger_probability,
        champion.prediction AS served_prediction, challenger.prediction AS challenger_prediction,
        champion.prediction = challenger.prediction AS agree
    FROM scored AS champion JOIN scored AS challenger USING (pair)
    WHERE champion.serves AND NOT challenger.serves AND agree IS NOT NULL"""

_TREE = "model_name, model_version, tree_no"

IMPORTANCE_TOPK = f"""
    WITH masses AS (SELECT *, 2 * n_fraud * (n_samples - n_fraud) / n_samples AS mass FROM forest_nodes),
    gains AS (
        SELECT {_TREE}, feature, mass - left_mass - right_mass AS gain,
            sum(gain) OVER (PARTITION BY {_TREE}) AS total
        FROM masses
        JOIN (SELECT {_TREE}, node_no AS left_node, mass AS left_mass FROM masses)
            USING ({_TREE}, left_node)
        JOIN (SELECT {_TREE}, node_no AS right_node, mass AS right_mass FROM masses)
            USING ({_TREE}, right_node)
        WHERE feature IS NOT NULL QUALIFY total > 0),
    means AS (
        SELECT model_name, model_version, feature, sum(gain / total) / any_value(trees) AS share
        FROM (
            SELECT *, count(DISTINCT tree_no) OVER (PARTITION BY model_name, model_version) AS trees
            FROM gains)
        GROUP BY ALL)
    SELECT model_name, model_version,
        row_number() OVER (
            PARTITION BY model_name, model_version
            ORDER BY round(coalesce(share, 0), 9) DESC, list_position({FEATURE_NAMES}, feature))
            AS place,
        feature, coalesce(share, 0) AS importance
    FROM (SELECT *, unnest({FEATURE_NAMES}) AS feature FROM {STORED_FORESTS})
    LEFT JOIN means USING (model_name, model_version, feature)
    QUALIFY place <= 10"""
