"""DuckDB reference queries for the publishing jobs, excluding those that fit iteratively."""

from riskspark.plans import shared_sql as shared

_LATEST_SCORE_FILTER = """QUALIFY row_number() OVER (
    PARTITION BY model_name, customer_id ORDER BY scored_at DESC, score_id DESC) = 1"""

EXPORTED_PREDICTIONS = f"""
SELECT model_name, customer_id, target, {shared.nan_to_null("prediction")} AS prediction
FROM past_scores WHERE dataset = 'oof'"""

LATEST_PREDICTIONS = f"""
SELECT model_name, customer_id, prediction, scored_at,
    count(*) OVER (PARTITION BY model_name, customer_id) AS versions
FROM past_scores WHERE dataset = 'test' AND prediction BETWEEN 0 AND 1 {_LATEST_SCORE_FILTER}"""

SWAP_SETS = f"""
WITH newest AS (FROM {shared.OUT_OF_FOLD_SCORES} {_LATEST_SCORE_FILTER}),
cuts AS (
    SELECT model_name, customer_id, target
    FROM {shared.lorenz_points("newest", "model_name", "customer_id DESC")}
    WHERE cum_weight <= budget),
membership AS (
    FROM (SELECT DISTINCT model_name FROM newest)
    CROSS JOIN (SELECT DISTINCT customer_id FROM newest)
    LEFT JOIN cuts USING (model_name, customer_id))
SELECT a.model_name AS model_a, b.model_name AS model_b,
    count(*) FILTER (a.target IS NOT NULL AND b.target IS NOT NULL) AS in_both,
    count(a.target) FILTER (b.target IS NULL) AS only_a,
    count(b.target) FILTER (a.target IS NULL) AS only_b,
    count(*) FILTER (a.target = 1 AND b.target IS NULL) AS defaults_only_a,
    count(*) FILTER (b.target = 1 AND a.target IS NULL) AS defaults_only_b
FROM membership a JOIN membership b
    ON a.customer_id = b.customer_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""

MODEL_BLEND = f"""
WITH shares AS (
    SELECT customer_id, prediction AS p,
        (rank() OVER (PARTITION BY model_name ORDER BY prediction) - 1
            + count(*) OVER (PARTITION BY model_name, prediction) / 2)
        / count(*) OVER (PARTITION BY model_name) AS share
    FROM ({LATEST_PREDICTIONS}))
SELECT customer_id, count(*)::INT AS models, avg(p) AS prediction, avg(share) AS rank_share
FROM shares GROUP BY customer_id"""
