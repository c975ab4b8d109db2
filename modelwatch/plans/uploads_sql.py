"""DuckDB SQL equivalents of the ``uploads`` queries."""

from modelwatch.plans.shared_sql import (
    SOURCE_SELECTION_CTES,
    FEATURE_HEADERS,
    UPLOAD_CTES,
    drift_stats_ctes,
    unpivot_finite_features,
)

CSV_TYPE_INFERENCE = f"""
    WITH {UPLOAD_CTES}
    SELECT file_id, column_name, column_no, count(*) FILTER (missing) AS missing_cells,
        count(*) FILTER (NOT missing AND x IS NULL) AS text_cells,
        CASE WHEN count(line_no) = 0 OR text_cells > 0 THEN 'string'
            WHEN missing_cells = 0 AND bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            ELSE 'double' END AS inferred_type
    FROM (
        SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
        FROM files)
    LEFT JOIN cells USING (file_id, column_name, column_no)
    GROUP BY file_id, column_name, column_no"""

UPLOAD_VALIDATION = f"""
    WITH {UPLOAD_CTES}
    SELECT file_id, len(header) AS column_count, records, broken_lines,
        coalesce(gaps, 0) AS missing_cells,
        coalesce(array_to_string(
            [name FOR name IN {FEATURE_HEADERS + ["Class"]} IF NOT list_contains(header, name)],
            ','), '') AS absent_columns,
        CASE WHEN absent_columns <> '' OR broken_lines > 0 THEN 'error'
            WHEN missing_cells > 0 THEN 'warning' ELSE 'passed' END AS status
    FROM files JOIN line_counts USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS gaps FROM cells WHERE missing GROUP BY ALL)
        USING (file_id)"""

FALLBACK_SCAN = f"""
    WITH {UPLOAD_CTES}, {SOURCE_SELECTION_CTES}
    SELECT file_name, copies,
        CASE WHEN file_name NOT LIKE '%.csv' THEN 'unsupported_format'
            WHEN file_id IS NULL THEN 'unreadable' ELSE 'loaded' END AS status,
        file_id, store, records
    FROM (SELECT file_name, count(*) AS copies FROM files GROUP BY ALL)
    LEFT JOIN chosen USING (file_name)"""

FEATURE_TARGET = f"""
    WITH {UPLOAD_CTES}
    SELECT file_id, line_no, target_column,
        max(x) FILTER (column_name = target_column) AS target_value,
        coalesce(list(x ORDER BY column_no)
            FILTER (column_name NOT IN ('ID', 'Time', target_column)), []) AS features
    FROM cells JOIN files USING (file_id) GROUP BY file_id, line_no, target_column"""

INFERENCE_FEATURES = f"""
    WITH {UPLOAD_CTES},
    labelled AS (
        SELECT file_id, count(*) AS n FROM cells
        WHERE column_name = 'Class' AND x IN (0, 1) AND regexp_full_match(cell, ' *[+-]?[0-9]+ *')
        GROUP BY ALL)
    SELECT file_id, coalesce(array_to_string(inputs, ','), '') AS input_columns,
        coalesce(array_to_string(
            [name FOR name IN inputs IF NOT list_contains({FEATURE_HEADERS}, name)], ','), '')
            AS unknown_columns,
        list_contains(header, 'Class') AS has_ground_truth, records,
        coalesce(n, 0) AS labelled_records
    FROM (SELECT *, [name FOR name IN header IF name NOT IN ('ID', 'Time', 'Class')] AS inputs FROM files)
    JOIN line_counts USING (file_id) LEFT JOIN labelled USING (file_id)"""

ADAPTIVE_SPLIT = f"""
    WITH {UPLOAD_CTES},
    classes AS (
        SELECT file_id, x, count(*) AS n FROM cells JOIN files USING (file_id)
        WHERE column_name = target_column AND x IS NOT NULL GROUP BY ALL),
    sizes AS (
        SELECT file_id, target_column, coalesce(sum(n), 0)::BIGINT AS row_count, count(x) AS k,
            min(n) AS smallest, (row_count + 4) // 5 AS held_out
        FROM files LEFT JOIN classes USING (file_id) GROUP BY file_id, target_column)
    SELECT file_id, target_column, row_count, if(k <= 10, 'stratified', 'random') AS split_method,
        if(row_count < 2 OR k <= 10 AND (smallest = 1 OR held_out < k OR row_count - held_out < k),
            'failed', 'prepared') AS status,
        CASE WHEN status = 'prepared' THEN row_count - held_out END AS train_size,
        CASE WHEN status = 'prepared' THEN held_out END AS test_size
    FROM sizes"""

_UPLOADED_VALUES = f"""(
    SELECT model_name, file_id AS period, lower(column_name) AS feature, x
    FROM cells JOIN files USING (file_id)
    WHERE list_contains({FEATURE_HEADERS}, column_name) AND x IS NOT NULL)"""

COMMON_FEATURE_DRIFT = f"""
    WITH {UPLOAD_CTES},
    {drift_stats_ctes(unpivot_finite_features("holdout_txns", "model_name"), _UPLOADED_VALUES, "model_name, feature")}
    SELECT file_id, feature,
        list_position(
            [lower(name) FOR name IN {FEATURE_HEADERS} IF list_contains(header, name)],
            feature)::BIGINT AS common_no,
        n_base, n_cur, wasserstein AS distance, round(distance, 12) >= 0.1 AS drifted
    FROM compared JOIN files ON file_id = period"""
