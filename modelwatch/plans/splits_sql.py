"""DuckDB SQL equivalent of the only non-random query in ``splits``."""

BASELINE_SELECT = """
    SELECT model_name, 'holdout' AS baseline_source, txn_id
    FROM holdout_txns SEMI JOIN scored_txns USING (model_name)
    UNION ALL
    SELECT model_name, 'first_half', txn_id
    FROM scored_txns ANTI JOIN holdout_txns USING (model_name)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY scored_at, txn_id)
        <= count(*) OVER (PARTITION BY model_name) // 2"""
