"""DuckDB reference queries for the model-input jobs that do not depend on random sampling."""

from riskspark.plans import shared_sql as shared

_IS_CATEGORY_INPUT = "of_category AND statistic = 'x_last'"

CATEGORY_CODES = f"SELECT * EXCLUDE (positives) FROM {shared.CATEGORY_CODES}"

ENCODED_CATEGORIES = f"""
SELECT *, code IS NULL AS unseen FROM {shared.encoded_categories("test_statements")}"""

TRAINING_MATRIX = f"""
SELECT customer_id,
    list(CASE WHEN {_IS_CATEGORY_INPUT} THEN code WHEN is_float THEN {shared.to_half_precision("value")} ELSE value END
        ORDER BY position) AS inputs,
    target
FROM {shared.feature_cells("train_statements")}
JOIN {shared.LABELS} USING (customer_id)
LEFT JOIN {shared.encoded_categories("train_statements")} USING (customer_id, column_name)
GROUP BY customer_id, target"""

SCORING_MATRIX = f"""
SELECT customer_id,
    list(if({_IS_CATEGORY_INPUT}, code, value) ORDER BY position) AS inputs,
    (count(*) FILTER ({_IS_CATEGORY_INPUT} AND code IS NULL))::INT AS unseen_columns
FROM {shared.feature_cells("test_statements")}
LEFT JOIN {shared.encoded_categories("test_statements")} USING (customer_id, column_name)
GROUP BY customer_id"""

FOLD_SIDE_COUNTS = f"""
WITH dealt AS (
    SELECT target, (row_number() OVER (ORDER BY target) - 1) % 5 AS home
    FROM {shared.LABELS} SEMI JOIN train_statements USING (customer_id))
SELECT fold::INT AS fold, dataset, count(target) AS customers,
    count(*) FILTER (target = 1) AS positives, avg(target) AS default_rate
FROM (FROM range(5) folds(fold), unnest(['train', 'valid']) sides(dataset))
LEFT JOIN dealt ON (home = fold) = (dataset = 'valid')
GROUP BY ALL"""
