"""DuckDB reference queries for the learning-curve jobs."""

from riskspark.plans import shared_sql as shared

FINAL_FOLD_PREDICTIONS = f"""
SELECT model_name, customer_id, fold, target,
    {shared.nan_to_null("predictions[-1]")} AS prediction,
    len(predictions)::INT AS round_no, count(*) OVER same_customer AS candidates
FROM round_scores WHERE dataset = 'valid' AND len(predictions) > 0
WINDOW same_customer AS (PARTITION BY model_name, customer_id)
QUALIFY trace_id = max(trace_id) OVER same_customer"""

_CURVE_POINT_KEYS = "model_name, fold, dataset, round_no"

LEARNING_CURVES = f"""
WITH elements AS (
    SELECT * EXCLUDE (predictions), generate_subscripts(predictions, 1)::INT AS round_no,
        unnest(predictions) AS prediction
    FROM round_scores),
usable AS (FROM elements WHERE target IN (0, 1) AND prediction BETWEEN 0 AND 1)
SELECT {_CURVE_POINT_KEYS}, n_rows, log_loss, risk_score
FROM {shared.metrics("usable", _CURVE_POINT_KEYS, "customer_id DESC, trace_id DESC")}"""

STOPPING_ROUNDS = f"""
WITH watched AS (
    SELECT *, if(metric = 'log_loss', -value, value) AS merit
    FROM (FROM ({LEARNING_CURVES}) WHERE dataset = 'valid')
    UNPIVOT INCLUDE NULLS (value FOR metric IN (log_loss, risk_score))),
records AS (
    SELECT *, merit - coalesce(max(merit) OVER earlier, '-inf') > 1e-12 AS improves FROM watched
    WINDOW earlier AS (PARTITION BY model_name, fold, metric ORDER BY round_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
bests AS (
    SELECT *, max(if(improves, round_no, NULL)) OVER so_far AS best_round,
        arg_max(value, if(improves, round_no, NULL)) OVER so_far AS best_value,
        max(round_no) OVER (PARTITION BY model_name, fold) AS last_round
    FROM records WINDOW so_far AS (PARTITION BY model_name, fold, metric ORDER BY round_no))
SELECT model_name, fold, patience, round_no AS stop_round,
    if(round_no - best_round >= patience, metric, 'rounds_ended') AS reason, best_round, best_value
FROM bests, unnest([3, 1500]) patiences(patience)
WHERE reason != 'rounds_ended' OR round_no = last_round
QUALIFY row_number() OVER (PARTITION BY model_name, fold, patience
    ORDER BY round_no, reason = 'rounds_ended', metric) = 1"""

BEST_ROUND_PREDICTIONS = f"""
SELECT model_name, customer_id, fold, best_round, target, predictions[best_round] AS prediction
FROM round_scores JOIN ({STOPPING_ROUNDS}) USING (model_name, fold)
WHERE patience = 3 AND dataset = 'valid' AND prediction BETWEEN 0 AND 1
QUALIFY trace_id = max(trace_id) OVER (PARTITION BY model_name, customer_id)"""
