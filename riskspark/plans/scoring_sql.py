"""DuckDB reference queries for the scoring jobs."""

from riskspark.plans import shared_sql as shared

_CELLS = shared.feature_cells("test_statements")
_PRODUCTION_SCORES = shared.tree_scores(shared.PRODUCTION_TREES, _CELLS)
_ALL_SCORES = shared.tree_scores("saved_trees", _CELLS)


def _variant_scores_sql(variants_expr: str, mask_condition: str) -> str:
    """Build SQL for production scores per ``variant``, nulling values where the mask applies."""
    masked_features = f"""(
        SELECT customer_id, variant, feature, value, if({mask_condition}, NULL, spelling) AS spelling
        FROM {_CELLS}, unnest({variants_expr}) variants(variant))"""
    return shared.tree_scores(
        shared.PRODUCTION_TREES, masked_features, "customer_id, variant"
    )


PREDICTIONS = f"SELECT customer_id, prediction FROM {_PRODUCTION_SCORES}"

FOLD_AVERAGES = f"""
SELECT model_name, customer_id, count(*)::INT AS folds, avg(p) AS prediction,
    min(p) AS lowest, max(p) AS highest, arg_max(p, fold) AS last_fold_prediction
FROM (SELECT model_name, customer_id, fold, prediction AS p FROM {_ALL_SCORES})
GROUP BY model_name, customer_id"""

HOLDOUT_METRICS = f"""
WITH labelled AS (FROM {_ALL_SCORES} JOIN {shared.LABELS} USING (customer_id))
SELECT model_name, fold, n_rows AS customers, positives,
    capture_rate, normalized_gini, risk_score, log_loss
FROM {shared.metrics("labelled", "model_name, fold", "customer_id DESC")}"""

_HALF_PRECISION_CELLS = f"""(
    SELECT * REPLACE (if(is_float, {shared.to_half_precision("value")}, value) AS value) FROM {_CELLS})"""

HALF_PRECISION_SHIFT = f"""
SELECT customer_id, plain.prediction, halved.prediction AS half_prediction,
    len([p FOR p IN list_zip(plain.leaves, halved.leaves) IF p[1] != p[2]])::INT AS trees_changed
FROM {_PRODUCTION_SCORES} plain
JOIN {shared.tree_scores(shared.PRODUCTION_TREES, _HALF_PRECISION_CELLS)} halved USING (customer_id)"""

COLUMN_ABLATION = f"""
WITH ablated AS MATERIALIZED (
    SELECT *, max(if(variant = 'none', prediction, NULL)) OVER (PARTITION BY customer_id)
        AS baseline
    FROM {_variant_scores_sql(str(["none", *shared.MEASURE_COLUMNS]), "column_name = variant")}
    JOIN {shared.LABELS} USING (customer_id))
SELECT variant AS column_name, risk_score, log_loss, mean_shift
FROM {shared.metrics("ablated", "variant", "customer_id DESC")}
JOIN (SELECT variant, avg(abs(prediction - baseline)) AS mean_shift FROM ablated GROUP BY variant)
    USING (variant)"""

# Each variant is a bitmask of the included feature families, with one bit per letter of 'dspbr'.
FAMILY_CONTRIBUTIONS = f"""
WITH RECURSIVE worth AS MATERIALIZED
    {_variant_scores_sql("range(32)", "variant & (1 << (strpos('dspbr', feature[1]) - 1)) = 0")},
families AS (SELECT 'dspbr'[i + 1] AS family, (1 << i)::INT AS flag FROM range(5) r(i)),
arrivals(flags) AS (
    SELECT []::INT[]
    UNION ALL
    SELECT list_append(flags, flag) FROM arrivals, families WHERE NOT list_contains(flags, flag)),
joinings AS (
    SELECT family, flag, list_sum(flags[:list_position(flags, flag)]) AS members
    FROM arrivals, families WHERE len(flags) = 5)
SELECT joined.customer_id, family, avg(joined.margin - earlier.margin) AS contribution,
    max(joined.margin) FILTER (joined.variant = 31) AS margin,
    max(earlier.margin) FILTER (earlier.variant = 0) AS base_margin
FROM joinings
JOIN worth joined ON joined.variant = members
JOIN worth earlier ON earlier.variant = members - flag AND earlier.customer_id = joined.customer_id
GROUP BY joined.customer_id, family"""

_MONTHLY_KEYS = "customer_id, as_of"
_MONTHLY_CELLS = shared.feature_cells(shared.MONTH_END_STATEMENTS, _MONTHLY_KEYS)

SCORE_HISTORY = f"""
SELECT customer_id, as_of, n_rows, prediction,
    lag(prediction) OVER so_far AS previous_prediction,
    max(prediction) OVER so_far AS peak_prediction
FROM {shared.tree_scores(shared.PRODUCTION_TREES, _MONTHLY_CELLS, _MONTHLY_KEYS)}
JOIN (SELECT {_MONTHLY_KEYS}, count(*) AS n_rows FROM {shared.MONTH_END_STATEMENTS} GROUP BY ALL)
    USING ({_MONTHLY_KEYS})
WINDOW so_far AS (PARTITION BY customer_id ORDER BY as_of)"""

BAND_MIGRATION = f"""
SELECT *, moves / sum(moves) OVER (PARTITION BY from_band) AS share FROM (
    SELECT least(floor(10 * previous_prediction), 9)::INT AS from_band,
        least(floor(10 * prediction), 9)::INT AS to_band, count(*) AS moves
    FROM ({SCORE_HISTORY}) WHERE previous_prediction IS NOT NULL GROUP BY ALL)"""
