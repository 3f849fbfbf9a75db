"""DuckDB reference queries for the feature jobs."""

from riskspark.plans import shared_sql as shared

TRAINING_FEATURES = f"""
SELECT customer_id, features, d_63_last, d_64_last, target
FROM {shared.packed_features("train_statements")} JOIN default_labels USING (customer_id)"""

SCORING_FEATURES = f"SELECT * FROM {shared.packed_features('test_statements')}"

FEATURE_STORE_COLUMNS = f"""
WITH train_rows AS (FROM default_labels SEMI JOIN train_statements USING (customer_id)),
cells(dataset, column_name, column_no, spelling) AS (
    SELECT 'train', feature, position + 1, spelling
    FROM {shared.feature_cells("train_statements")} JOIN train_rows USING (customer_id)
    WHERE is_stored
    UNION ALL SELECT 'train', 'customer_id', 1, customer_id::VARCHAR FROM train_rows
    UNION ALL
    SELECT 'train', 'target', {len(shared.STORED_FEATURES) + 2}, target::VARCHAR FROM train_rows
    UNION ALL
    SELECT 'test', feature, position + 1, spelling
    FROM {shared.feature_cells("test_statements")} WHERE is_stored
    UNION ALL
    SELECT DISTINCT 'test', 'customer_id', 1, customer_id::VARCHAR
    FROM test_statements WHERE customer_id IS NOT NULL)
SELECT dataset, column_name, column_no::INT AS column_no,
    count(*) AS row_count, count(spelling) AS filled_count
FROM cells GROUP BY ALL"""

WIDE_FEATURES = f"""
SELECT customer_id, column_name, COLUMNS('^x_(mean|std|min|max|last|diff1)$')::FLOAT
FROM {shared.numeric_statistics("wide_statements")}"""

REFRESHED_FEATURES = f"""
SELECT * FROM {shared.packed_features("test_statements")} JOIN (
    SELECT customer_id,
        CASE WHEN min(loaded_at) >= '2024-07-20' THEN 'inserted'
             WHEN max(loaded_at) < '2024-07-20' THEN 'kept'
             ELSE 'updated' END AS outcome
    FROM test_statements GROUP BY customer_id) USING (customer_id)"""

MONTH_END_FEATURES = f"""
SELECT * FROM {shared.packed_features(shared.MONTH_END_STATEMENTS, "customer_id, as_of")}"""

LATEST_VALUE_FEATURES = f"""
SELECT customer_id, column_name, x_last::FLOAT AS x_last, x_mean::FLOAT AS x_mean,
    x_last_round2::FLOAT AS x_last_round2, x_last_mean_diff::FLOAT AS x_last_mean_diff
FROM {shared.numeric_statistics("train_statements")}"""

HALF_PRECISION_LOSSES = f"""
SELECT feature,
    count(value) AS n_values,
    count(*) FILTER (rounded != value) AS n_changed,
    count(*) FILTER (isfinite(value) AND isinf(rounded)) AS n_overflow,
    count(*) FILTER (value != 0 AND rounded = 0) AS n_zeroed,
    count(DISTINCT rounded) AS n_distinct,
    max(abs(rounded - value)) FILTER (isfinite(rounded)) AS max_error
FROM (SELECT *, {shared.to_half_precision("value")} AS rounded
      FROM {shared.numeric_feature_cells("train_statements")} WHERE is_float)
GROUP BY feature"""
