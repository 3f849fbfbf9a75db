"""DuckDB reference queries that compute each streaming job's final table from the full input."""

from riskspark.plans import features_sql, scoring_sql
from riskspark.plans import shared_sql as shared

CURRENT_FEATURES = features_sql.SCORING_FEATURES

CURRENT_PREDICTIONS = f"""
SELECT customer_id, prediction, count(*) AS n_rows, max(s_2) AS last_date
FROM ({scoring_sql.PREDICTIONS}) JOIN test_statements USING (customer_id)
GROUP BY customer_id, prediction"""

MONTHLY_INTAKE = f"""
SELECT date_trunc('month', s_2)::DATE AS statement_month,
    count(*) AS statements,
    count(*) FILTER (loaded_at::DATE - s_2 > 7) AS late_statements,
    max(loaded_at::DATE - s_2)::INT AS max_delay_days,
    sum({shared.MISSING_VALUE_COUNT})::BIGINT AS missing_values
FROM (SELECT DISTINCT ON (statement_id) * FROM train_statements)
WHERE customer_id IS NOT NULL AND s_2 IS NOT NULL GROUP BY statement_month"""

TRAINABLE_CUSTOMERS = f"""
SELECT * FROM (
    SELECT customer_id, max(target) AS target, count(*) AS label_rows
    FROM default_labels WHERE target IN (0, 1) GROUP BY customer_id)
JOIN (
    SELECT customer_id, count(*) AS statement_rows, max(s_2) AS last_date,
        last(p_2 ORDER BY s_2 NULLS FIRST, statement_id)
            FILTER ({shared.normalize_column("p_2")} IS NOT NULL) AS p_2_last
    FROM train_statements GROUP BY customer_id) USING (customer_id)"""

DAILY_SCORES = f"""
SELECT model_name, dataset, scored_at::DATE AS score_date,
    count(*) AS n_rows,
    count(*) FILTER (is_valid IS NOT TRUE) AS invalid_rows,
    avg(prediction) FILTER (is_valid) AS mean_prediction,
    count(*) FILTER (is_valid AND target IN (0, 1)) AS rated_rows,
    avg({shared.ROW_LOG_LOSS}) FILTER (is_valid AND target IN (0, 1)) AS log_loss
FROM (SELECT *, prediction BETWEEN 0 AND 1 AS is_valid FROM past_scores)
GROUP BY model_name, dataset, score_date"""
