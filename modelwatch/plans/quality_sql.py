"""DuckDB SQL equivalents of the queries in ``quality``."""

from modelwatch.plans.shared_sql import (
    PREDICTION_STATISTICS,
    MISSING_FEATURE_COUNT,
    WEEK_START,
    unpivot_finite_features,
)

DATA_QUALITY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(name, '*') AS column_name,
        (SELECT count(*) FROM {table}) AS row_count, sum(missing)::BIGINT AS missing_count,
        if(missing_count > 0, 'warning', 'passed') AS status
    FROM (
        UNPIVOT (SELECT count(*) - count(nullif(ltrim(COLUMNS(*)::VARCHAR, '-'), 'nan')) FROM {table})
        ON COLUMNS(*) INTO NAME name VALUE missing)
    GROUP BY ROLLUP (name)"""
    for table in ("train_txns", "holdout_txns", "batch_txns", "scored_txns")
)

DATASET_SUMMARY = """
    SELECT coalesce(side, 'all') AS split, count(*) AS row_count, 29::BIGINT AS feature_count,
        count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count / row_count AS fraud_rate
    FROM (
        SELECT 'train' AS side, is_fraud FROM train_txns
        UNION ALL SELECT 'test', is_fraud FROM holdout_txns)
    GROUP BY ROLLUP (side)"""

BATCH_SUMMARY = f"""
    SELECT batch_id, model_name, model_version, count(*) AS batch_size,
        count(*) FILTER (prediction IN (0, 1)) AS scored_rows, {PREDICTION_STATISTICS},
        count(*) FILTER (is_fraud IN (0, 1)) > 0 AS has_ground_truth
    FROM scored_txns GROUP BY ALL"""

MONITORING_SUMMARY = f"""
    SELECT batches.*, coalesce(n, 0) AS baseline_rows, rate AS baseline_fraud_rate,
        coalesce(missing, 0)::BIGINT AS baseline_missing
    FROM (
        SELECT batch_id, model_name, count(*) AS batch_rows, {PREDICTION_STATISTICS},
            avg(fraud_probability) FILTER (isfinite(fraud_probability)) AS avg_fraud_probability,
            sum({MISSING_FEATURE_COUNT} + (is_fraud IS NULL)::INT + (prediction IS NULL)::INT
                + coalesce(isnan(fraud_probability), true)::INT)::BIGINT AS batch_missing
        FROM scored_txns GROUP BY ALL) AS batches
    LEFT JOIN (
        SELECT model_name, count(*) AS n, avg((is_fraud = 1)::INT) AS rate,
            sum({MISSING_FEATURE_COUNT}) AS missing
        FROM holdout_txns GROUP BY ALL) USING (model_name)"""

FEATURE_DESCRIBE = f"""
    SELECT side, model_name, feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (
        {unpivot_finite_features("holdout_txns", "'baseline' AS side, model_name")}
        UNION ALL {unpivot_finite_features("scored_txns", "'current' AS side, model_name")})
    GROUP BY ALL"""

PROBABILITY_HISTOGRAM = f"""
    SELECT model_name, week_start, bin_no, count(*) FILTER (own_bin = bin_no) AS row_count,
        count(*) FILTER (own_bin = bin_no AND is_fraud = 1) AS fraud_count,
        row_count / count(*) AS row_share
    FROM (
        SELECT model_name, {WEEK_START} AS week_start, is_fraud, unnest(range(10)) AS bin_no,
            least(floor(10 * fraud_probability), 9) AS own_bin
        FROM scored_txns
        WHERE txn_ts IS NOT NULL AND isfinite(fraud_probability) AND fraud_probability BETWEEN 0 AND 1)
    GROUP BY model_name, week_start, bin_no"""
