"""DuckDB reference queries for the exact (non-approximate) model evaluation jobs."""

from riskspark.plans import shared_sql as shared

_TIE_BREAKERS = "customer_id DESC, score_id DESC"
_METRICS_BY_DATASET = shared.metrics(
    shared.VALID_LABELLED_SCORES, "model_name, dataset"
)

SCORE_RANKS = f"""
SELECT score_id, model_name, dataset, customer_id,
    row_number() OVER (ranking ORDER BY prediction DESC, {_TIE_BREAKERS}) AS score_rank,
    row_number() OVER (ranking ORDER BY target DESC NULLS LAST, {_TIE_BREAKERS}) AS ideal_rank
FROM past_scores WHERE prediction BETWEEN 0 AND 1
WINDOW ranking AS (PARTITION BY model_name, dataset)"""

LORENZ_CURVE = f"""
SELECT score_id, model_name, dataset, weight, cum_weight, cum_positives,
    cum_weight / all_weight AS weight_share, cum_positives / all_positives AS lorenz
FROM {shared.lorenz_points(shared.VALID_LABELLED_SCORES, "model_name, dataset", _TIE_BREAKERS)}"""

CAPTURE_RATES = f"""
SELECT model_name, dataset, budget, positives, cut_rows, cut_positives,
    cut_positives / nullif(positives, 0) AS capture_rate
FROM {_METRICS_BY_DATASET}"""

GINIS = f"""
SELECT model_name, dataset, n_rows, weighted_gini, ideal_gini, normalized_gini
FROM {_METRICS_BY_DATASET}"""

POOLED_RISK_SCORES = f"""
SELECT model_name, n_rows, positives, capture_rate, normalized_gini, risk_score
FROM {shared.metrics(shared.OUT_OF_FOLD_SCORES, "model_name")}"""

FOLD_RISK_SCORES = f"""
SELECT model_name, fold, n_rows, positives, risk_score
FROM {shared.metrics(shared.OUT_OF_FOLD_SCORES, "model_name, fold")} WHERE fold IS NOT NULL"""

LOG_LOSSES = f"""
SELECT model_name, dataset, count(loss) AS n_rows, count(*) - count(loss) AS rejected_rows,
    avg(loss) AS log_loss
FROM past_scores
LEFT JOIN (SELECT score_id, {shared.ROW_LOG_LOSS} AS loss FROM {shared.VALID_LABELLED_SCORES})
    USING (score_id)
GROUP BY model_name, dataset"""

CALIBRATION_BANDS = f"""
WITH bands AS (
    SELECT model_name, dataset, least(floor(10 * prediction), 9)::INT AS band,
        count(*) AS n_rows, sum(target)::BIGINT AS positives, avg(prediction) AS mean_prediction,
        avg(target) AS default_rate,
        sum(target) / sum(if(target = 0, 20, 1)) AS weighted_default_rate
    FROM {shared.VALID_LABELLED_SCORES} GROUP BY ALL)
SELECT *, sum(positives) OVER (whole ORDER BY band DESC) / nullif(sum(positives) OVER whole, 0)
    AS found_share
FROM bands WINDOW whole AS (PARTITION BY model_name, dataset)"""

MODEL_REPORT = f"""
SELECT model_name, model_type, fitted AS is_fitted,
    max(risk_score) FILTER (fitted AND dataset = 'oof') AS train_score,
    max(risk_score) FILTER (fitted AND dataset = 'test') AS test_score
FROM model_specs LEFT JOIN {_METRICS_BY_DATASET} USING (model_name)
GROUP BY model_name, model_type, fitted"""

LEADERBOARD = f"""
SELECT model_name,
    (row_number() OVER (ORDER BY pooled.risk_score DESC NULLS LAST, model_name))::INT AS place,
    pooled.risk_score,
    count(by_fold.risk_score)::INT AS folds,
    avg(by_fold.risk_score) AS fold_mean,
    stddev_samp(by_fold.risk_score) AS fold_std,
    min(by_fold.risk_score) AS fold_min,
    auc
FROM ({POOLED_RISK_SCORES}) pooled
LEFT JOIN ({FOLD_RISK_SCORES}) by_fold USING (model_name)
LEFT JOIN {shared.pairwise_auc(shared.OUT_OF_FOLD_SCORES, "model_name")} USING (model_name)
GROUP BY model_name, pooled.risk_score, auc"""

SEGMENT_RISK_SCORES = f"""
WITH segmented AS (
    SELECT *, (SELECT count(DISTINCT date_trunc('month', s_2)) FROM train_statements history
               WHERE history.customer_id = score.customer_id)::INT AS history_months
    FROM {shared.OUT_OF_FOLD_SCORES} score)
SELECT model_name, history_months, n_rows, positives, risk_score
FROM {shared.metrics("segmented", "model_name, history_months")}"""

PREDICTION_DRIFT = """
WITH valid AS (FROM past_scores WHERE prediction BETWEEN 0 AND 1 AND dataset IN ('oof', 'test')),
deciles AS (
    SELECT model_name, list_distinct([xs[ceil(k * len(xs) / 10)::INT] FOR k IN range(1, 10)])
        AS edges
    FROM (SELECT model_name, list(prediction ORDER BY prediction) AS xs
          FROM valid WHERE dataset = 'oof' GROUP BY model_name)),
counts AS (
    SELECT model_name, len([e FOR e IN coalesce(edges, []) IF e < prediction]) AS bin,
        count(*) FILTER (dataset = 'oof') AS earlier, count(*) FILTER (dataset = 'test') AS later
    FROM valid LEFT JOIN deciles USING (model_name) GROUP BY 1, 2),
shares AS (
    SELECT *, greatest(earlier / sum(earlier) OVER whole, 1e-4) AS a,
        greatest(later / sum(later) OVER whole, 1e-4) AS b
    FROM counts WINDOW whole AS (PARTITION BY model_name))
SELECT model_name, count(*)::INT AS bins,
    if(sum(earlier) > 0 AND sum(later) > 0, sum((a - b) * ln(a / b)), NULL) AS psi
FROM shares GROUP BY model_name"""
