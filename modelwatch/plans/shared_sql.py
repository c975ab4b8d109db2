"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_sql`` modules."""

FEATURE_NAMES = [f"v{i}" for i in range(1, 29)] + ["amount"]
FEATURES = ", ".join(FEATURE_NAMES)
FEATURE_HEADERS = [name.capitalize() for name in FEATURE_NAMES]
CORE_METRICS = ["accuracy", "precision", "recall", "f1_score"]

ALL_FINITE = (
    "coalesce("
    + " AND ".join(f"isfinite({name})" for name in FEATURE_NAMES)
    + ", false)"
)
MISSING_FEATURE_COUNT = " + ".join(
    f"coalesce(isnan({name}), true)::INT" for name in FEATURE_NAMES
)
HAS_LABEL_AND_PREDICTION = "is_fraud IN (0, 1) AND prediction IN (0, 1)"
WEEK_START = "date_trunc('week', txn_ts)::DATE"
SIX_HOUR_WINDOW = "time_bucket(INTERVAL 6 HOUR, txn_ts)"
IS_CHAMPION = "tags['role'] = 'champion' AND tags['status'] = 'production'"
IS_CHALLENGER = "tags['role'] = 'challenger' AND tags['status'] = 'staging'"

OUTCOME_COUNTS = """
    count(*) FILTER (is_fraud = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_fraud = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_fraud = 1 AND prediction = 0) AS fn,
    count(*) FILTER (is_fraud = 0 AND prediction = 0) AS tn"""

METRICS_FROM_COUNTS = """
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""

PASSES_GATE = 'least(accuracy, "precision", recall, f1_score) >= 0.6::DOUBLE'

PREDICTION_STATISTICS = """
    count(*) FILTER (prediction = 1) AS fraud_predictions,
    100 * count(*) FILTER (prediction = 1)
        / nullif(count(*) FILTER (prediction IN (0, 1)), 0) AS fraud_percentage"""


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN trim({expr})::DOUBLE END"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def metrics_by(relation: str, keys: str) -> str:
    """Build a subquery for confusion matrix counts, accuracy, precision, recall and F1 per group."""
    return f"""(
        SELECT *, {METRICS_FROM_COUNTS}
        FROM (SELECT {keys}, {OUTCOME_COUNTS} FROM {relation} WHERE {HAS_LABEL_AND_PREDICTION} GROUP BY {keys}))"""


def roc_auc_by(relation: str, keys: str) -> str:
    """Build a subquery for ROC AUC per group, using the sum of the positive class's mid-ranks."""
    return f"""(
        SELECT {keys},
            count(*) FILTER (is_fraud = 1) AS positives,
            count(*) FILTER (is_fraud = 0) AS negatives,
            (sum(mid_rank) FILTER (is_fraud = 1) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS roc_auc
        FROM (
            SELECT {keys}, is_fraud, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
            FROM {relation}
            WHERE is_fraud IN (0, 1) AND isfinite(fraud_probability)
            WINDOW scores AS (PARTITION BY {keys} ORDER BY fraud_probability))
        GROUP BY {keys})"""


def all_metrics_by(relation: str, keys: str) -> str:
    valid_rows = f"(SELECT * FROM {relation} WHERE {HAS_LABEL_AND_PREDICTION} AND isfinite(fraud_probability))"
    return f"(FROM {metrics_by(valid_rows, keys)} JOIN {roc_auc_by(valid_rows, keys)} USING ({keys}))"


def unpivot_finite_features(relation: str, keys: str) -> str:
    """Build a subquery that unpivots features into ``feature`` and ``x``, keeping finite values."""
    return f"""(
        SELECT * FROM (
            SELECT {keys}, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURES}]) AS x
            FROM {relation})
        WHERE isfinite(x))"""


def drift_stats_ctes(baseline: str, current: str, keys: str) -> str:
    """Build CTEs ending in ``compared``, which holds the drift statistics per key and ``period``.

    The baseline is replicated for each period of ``current``. The minimum is subtracted before computing
    the standard deviation, to avoid losing precision on large, closely spaced values such as IDs.
    """
    return f"""
    base_values AS {baseline},
    cur_values AS (SELECT * FROM {current} WHERE period IS NOT NULL),
    value_counts AS (
        SELECT {keys}, period, x, sum(b)::BIGINT AS b, sum(c)::BIGINT AS c
        FROM (
            SELECT {keys}, period, x, b, 0 AS c
            FROM (SELECT {keys}, x, count(*) AS b FROM base_values GROUP BY ALL)
            JOIN (SELECT DISTINCT {keys}, period FROM cur_values) USING ({keys})
            UNION ALL
            SELECT {keys}, period, x, 0, 1 FROM cur_values SEMI JOIN base_values USING ({keys}))
        GROUP BY ALL),
    steps AS (
        SELECT *,
            (sum(b) OVER whole)::BIGINT AS n_base, (sum(c) OVER whole)::BIGINT AS n_cur,
            b / n_base AS p, c / n_cur AS q,
            abs(sum(b) OVER rising / n_base - sum(c) OVER rising / n_cur) AS gap,
            coalesce(lead(x) OVER rising - x, 0) AS width
        FROM value_counts
        WINDOW whole AS (PARTITION BY {keys}, period),
            rising AS (PARTITION BY {keys}, period ORDER BY x)),
    compared AS (
        SELECT {keys}, period, n_base, n_cur, count(*) AS levels, max(gap) AS ks,
            sum(gap * width) AS area, area / any_value(scale) AS wasserstein,
            sqrt(greatest(0, sum(
                CASE WHEN b > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
                + CASE WHEN c > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2)) AS jensen_shannon,
            CASE WHEN min(b) > 0 THEN sum(pow(c - n_cur * p, 2) / nullif(n_cur * p, 0)) END AS chi,
            arg_max(p, x) AS share_base, arg_max(q, x) AS share_cur,
            arg_max(b + c, x) / (n_base + n_cur) AS pooled,
            CASE WHEN levels = 1 THEN 0 ELSE abs(share_cur - share_base)
                / sqrt(pooled * (1 - pooled) * (1 / n_base + 1 / n_cur)) END AS z
        FROM steps
        JOIN (
            SELECT {keys}, greatest(stddev_pop(x - lowest), 0.001) AS scale
            FROM (SELECT *, min(x) OVER (PARTITION BY {keys}) AS lowest FROM base_values)
            GROUP BY ALL) USING ({keys})
        GROUP BY {keys}, period, n_base, n_cur)"""


def holdout_drift_stats_ctes(table: str, period: str = "0") -> str:
    current = unpivot_finite_features(table, f"model_name, {period} AS period")
    return drift_stats_ctes(
        unpivot_finite_features("holdout_txns", "model_name"),
        current,
        "model_name, feature",
    )


def _erfc(x: str) -> str:
    """Approximate the complementary error function to within 1.5e-7 (Abramowitz and Stegun, 7.1.26)."""
    t = f"(1 / (1 + 0.3275911 * {x}))"
    return f"""(exp(-pow({x}, 2)) * {t} * (0.254829592 + {t} * (-0.284496736
        + {t} * (1.421413741 + {t} * (-1.453152027 + {t} * 1.061405429)))))"""


Z_P_VALUE = _erfc("(z / sqrt(2))")

CHI_SQUARE_P_VALUE = f"""CASE
    WHEN chi IS NULL THEN 0
    WHEN levels = 3 THEN exp(-chi / 2)
    WHEN levels = 4 THEN {_erfc("sqrt(chi / 2)")} + sqrt(2 * chi / pi()) * exp(-chi / 2)
    WHEN levels = 5 THEN (1 + chi / 2) * exp(-chi / 2) END"""

KS_P_VALUE = """CASE WHEN ks * sqrt(n_base * n_cur / (n_base + n_cur)) < 0.2 THEN 1
    ELSE 2 * list_sum([
        pow(-1, j - 1) * exp(-2 * j * j * ks * ks * n_base * n_cur / (n_base + n_cur))
        FOR j IN range(1, 101)]) END"""

# Selects a statistical test for each feature and flags drift. Must follow the ``compared`` CTE.
DRIFT_TEST_CTES = f"""
    tested AS (
        SELECT *,
            CASE WHEN n_base > 1000 THEN if(levels <= 5, 'jensen_shannon', 'wasserstein')
                WHEN levels <= 2 THEN 'z' WHEN levels <= 5 THEN 'chi_square' ELSE 'ks'
                END AS test_name,
            CASE test_name WHEN 'z' THEN z WHEN 'chi_square' THEN chi WHEN 'ks' THEN ks
                WHEN 'jensen_shannon' THEN jensen_shannon ELSE wasserstein END AS statistic,
            CASE test_name WHEN 'z' THEN {Z_P_VALUE} < 0.05
                WHEN 'chi_square' THEN {CHI_SQUARE_P_VALUE} < 0.05
                WHEN 'ks' THEN {KS_P_VALUE} < 0.05 ELSE statistic >= 0.1 END AS drifted
        FROM compared)"""


def highest_version(condition: str) -> str:
    return f"""(
        SELECT model_name, max(version_no)::VARCHAR AS model_version
        FROM model_versions WHERE {condition} GROUP BY model_name)"""


STORED_FORESTS = "(SELECT DISTINCT model_name, model_version FROM forest_nodes)"

SERVING_VERSIONS = f"""(
    SELECT model_name, arg_min(model_version, model_version = 'local') AS model_version
    FROM {STORED_FORESTS} AS stored
    WHERE model_version = 'local'
        OR (model_name, model_version) IN (
            SELECT (model_name, model_version) FROM {highest_version(IS_CHAMPION)})
    GROUP BY model_name)"""


# Recursive CTEs ending in ``scored``. Must follow ``unscored`` (numbered rows with a model, a version
# and a ``scorable`` flag) and ``forest_inputs`` (the value ``x`` for each row and ``feature``).
TREE_TRAVERSAL_CTES = """
    walk AS (
        SELECT row_id, model_name, model_version, tree_no, node_no
        FROM unscored JOIN forest_nodes USING (model_name, model_version)
        WHERE node_no = 0 AND scorable
        UNION ALL
        SELECT row_id, model_name, model_version, tree_no, if(x <= threshold, left_node, right_node)
        FROM walk
        JOIN forest_nodes USING (model_name, model_version, tree_no, node_no)
        JOIN forest_inputs USING (row_id, feature)),
    scored AS (
        SELECT *, (fraud_probability > 0.5)::INT AS prediction
        FROM unscored LEFT JOIN (
            SELECT row_id, round(avg(n_fraud / n_samples), 9) AS fraud_probability
            FROM walk JOIN forest_nodes USING (model_name, model_version, tree_no, node_no)
            WHERE feature IS NULL GROUP BY row_id) USING (row_id))"""


def forest_scoring_ctes(relation: str) -> str:
    """Build recursive CTEs ending in ``scored``, which scores each row with its model and version."""
    return f"""
    unscored AS MATERIALIZED (SELECT row_number() OVER () AS row_id, {ALL_FINITE} AS scorable, * FROM {relation}),
    forest_inputs AS MATERIALIZED {unpivot_finite_features("unscored WHERE scorable", "row_id")}, {TREE_TRAVERSAL_CTES}"""


BATCH_SCORING_CTES = forest_scoring_ctes(
    f"batch_txns LEFT JOIN {SERVING_VERSIONS} USING (model_name)"
)

# Parses uploads into ``files``, ``body`` and ``cells``. ``cells`` has one row per record and header column.
UPLOAD_CTES = f"""
    parsed AS (
        SELECT *, [
            if(raw LIKE '"%",', replace(raw[2:-3], '""', '"'), raw[:-2])
            FOR raw IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),')] AS fields
        FROM upload_lines),
    files AS (
        SELECT file_id, store, file_name, model_name, line_text AS header_text, fields AS header,
            list_has_all(fields, {FEATURE_HEADERS}) AS has_features,
            if(list_contains(fields, 'Class'), 'Class', fields[-1]) AS target_column
        FROM parsed WHERE line_no = 1),
    body AS (
        SELECT file_id, line_no, fields, header, len(fields) > len(header) AS broken
        FROM parsed JOIN files USING (file_id) WHERE line_no > 1 AND line_text <> ''),
    cells AS (
        SELECT file_id, line_no, column_no, header[column_no] AS column_name,
            fields[column_no] AS cell,
            coalesce(cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None'), true) AS missing,
            {number("cell")} AS x
        FROM (SELECT *, unnest(range(1, len(header) + 1)) AS column_no FROM body WHERE NOT broken)),
    line_counts AS (
        SELECT file_id, count(*) FILTER (NOT broken) AS records,
            count(*) FILTER (broken) AS broken_lines
        FROM files LEFT JOIN body USING (file_id) GROUP BY file_id)"""

# Selects the first valid source for each file name. Must follow ``UPLOAD_CTES``.
SOURCE_SELECTION_CTES = """
    newest AS (
        FROM files JOIN line_counts USING (file_id)
        WHERE store IN ('datastore', 'local') AND file_name LIKE '%.csv'
        QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name, store)),
    chosen AS (
        FROM newest WHERE header_text <> '' AND broken_lines = 0
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY store = 'local') = 1)"""

PENDING_REQUESTS = "(SELECT * FROM approval_requests WHERE status = 'pending')"

VALID_DECISIONS = """(
    SELECT DISTINCT decision_id, approval_id, lower(decision) AS verdict, approver_email,
        comment_text AS decision_comment, decided_at
    FROM approval_decisions WHERE lower(decision) IN ('approved', 'rejected'))"""

APPROVAL_RECORDS = f"""(
    SELECT approval_id, model_name, challenger_version, created_at,
        coalesce(last(verdict ORDER BY decided_at, decision_id), 'pending') AS status,
        last(approver_email ORDER BY decided_at, decision_id) AS approved_by,
        last(decision_comment ORDER BY decided_at, decision_id)
            FILTER (decision_comment <> '') AS approval_comments,
        coalesce(max(decided_at), created_at) AS updated_at,
        count(decision_id) AS decision_count,
        coalesce(bool_or(decided_at <= created_at + INTERVAL 24 HOUR), false) AS answered_in_time
    FROM {PENDING_REQUESTS} LEFT JOIN {VALID_DECISIONS} USING (approval_id)
    GROUP BY approval_id, model_name, challenger_version, created_at)"""

DECISION_OUTCOMES = f"""(
    SELECT decision_id, approval_id, decided_at, request.model_name,
        CASE WHEN request.model_name IS NULL THEN 'unknown_request'
            WHEN coalesce(lower(decision), '') NOT IN ('approved', 'rejected') THEN 'invalid_decision'
            WHEN challenger.version_no IS NULL THEN 'unknown_version'
            WHEN lower(decision) = 'approved' AND champion.version_no IS NULL THEN 'unknown_version'
            ELSE lower(decision) END AS outcome,
        CASE outcome WHEN 'approved' THEN challenger_version END AS promoted_version,
        CASE outcome WHEN 'approved' THEN champion_version
            WHEN 'rejected' THEN challenger_version END AS archived_version
    FROM (SELECT DISTINCT * FROM approval_decisions)
    LEFT JOIN {PENDING_REQUESTS} AS request USING (approval_id)
    LEFT JOIN model_versions AS challenger
        ON challenger.model_name = request.model_name AND challenger.version_no = challenger_version
    LEFT JOIN model_versions AS champion
        ON champion.model_name = request.model_name AND champion.version_no = champion_version)"""


def with_next_versions(runs: str) -> str:
    return f"""(
        SELECT *,
            row_number() OVER (PARTITION BY model_name ORDER BY finished_at, run_id) AS turn,
            coalesce(highest, 0) + turn AS version_no
        FROM {runs} LEFT JOIN (
            SELECT model_name, max(version_no) AS highest FROM model_versions GROUP BY ALL)
            USING (model_name))"""


def live_degradation_ctes(relation: str) -> str:
    """Build CTEs ending in ``verdicts``, which flags models ``degraded`` against their last three records."""
    return f"""
    live AS (
        SELECT model_name, unnest({CORE_METRICS}) AS metric,
            unnest([accuracy, "precision", recall, f1_score]) AS x
        FROM {metrics_by(relation, "model_name")}),
    recent AS (
        FROM metric_history
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY record_id DESC) <= 3),
    changes AS (
        SELECT model_name, metric, count(record_id) AS known,
            avg(if(isfinite(metrics[metric]), metrics[metric], 0)) AS base,
            CASE WHEN base > 0 THEN (x - base) / base * 100 ELSE 0 END AS change
        FROM live LEFT JOIN recent USING (model_name) GROUP BY model_name, metric, x),
    verdicts AS (
        SELECT model_name,
            min(known) = 3 AND least(max(change) FILTER (metric = 'f1_score'), avg(change)) < -5
                AS degraded
        FROM changes GROUP BY ALL)"""


def metric_change_ctes(lookback: int) -> str:
    """Build the ``records``, ``entries``, ``changes`` and ``verdicts`` CTEs from the metric history.

    ``changes`` has one row per finite metric for each record with at least ``lookback`` prior records.
    """
    return f"""
    records AS (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY record_id) AS turn
        FROM metric_history),
    entries AS (
        SELECT * FROM (
            SELECT record_id, model_name, turn,
                unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS x
            FROM records)
        WHERE isfinite(x)),
    changes AS (
        SELECT latest.record_id, latest.metric, latest.model_name, latest.x AS current_value,
            coalesce(sum(earlier.x ORDER BY earlier.turn), 0) / {lookback} AS historical_average,
            CASE WHEN historical_average > 0
                THEN (current_value - historical_average) / historical_average * 100
                ELSE 0 END AS percentage_change
        FROM entries AS latest LEFT JOIN entries AS earlier
            ON earlier.model_name = latest.model_name AND earlier.metric = latest.metric
            AND latest.turn - earlier.turn BETWEEN 1 AND {lookback}
        WHERE latest.turn > {lookback}
        GROUP BY latest.record_id, latest.metric, latest.model_name, latest.x),
    verdicts AS (
        SELECT record_id, records.model_name,
            max(percentage_change) FILTER (metric = 'f1_score') AS primary_change,
            avg(percentage_change) AS mean_change,
            CASE WHEN turn > {lookback} THEN least(min(percentage_change), 0) END AS max_degradation,
            CASE WHEN turn <= {lookback} THEN 'insufficient_history'
                WHEN primary_change < -5 THEN 'primary_metric'
                WHEN mean_change < -5 THEN 'mean_change' ELSE 'stable' END AS reason,
            if(reason IN ('primary_metric', 'mean_change'), 'triggered', 'not_needed') AS status
        FROM records LEFT JOIN changes USING (record_id)
        GROUP BY record_id, records.model_name, turn)"""
