"""DuckDB reference queries for the exact (non-approximate) feature screening jobs."""

from riskspark.plans import shared_sql as shared

_LABELLED_CELLS = f"""(
    SELECT customer_id, feature, value, target
    FROM {shared.numeric_feature_cells("train_statements")}
    JOIN {shared.LABELS} USING (customer_id))"""

CATEGORY_DEFAULT_RATES = f"""
SELECT column_name, code, customers, positives, positives / customers AS default_rate,
    default_rate / nullif(sum(positives) OVER whole / sum(customers) OVER whole, 0) AS lift,
    (row_number() OVER (whole ORDER BY positives / customers DESC, code))::INT AS risk_order
FROM {shared.CATEGORY_CODES} WINDOW whole AS (PARTITION BY column_name)"""

SINGLE_FEATURE_RATINGS = f"""
WITH labelled AS MATERIALIZED {_LABELLED_CELLS},
directions AS (
    SELECT *, if(auc >= 0.5, 1, -1) AS direction
    FROM {shared.pairwise_auc("(FROM labelled WHERE value IS NOT NULL)", "feature", "value")}),
turned AS (
    SELECT *, direction * value AS prediction
    FROM labelled JOIN directions USING (feature) WHERE value IS NOT NULL)
SELECT feature, customers, auc, direction, normalized_gini, risk_score
FROM (SELECT feature, count(value) AS customers FROM labelled GROUP BY feature)
LEFT JOIN directions USING (feature)
LEFT JOIN {shared.metrics("turned", "feature", "customer_id DESC")} USING (feature)"""

BEST_SPLITS = f"""
WITH labelled AS MATERIALIZED {_LABELLED_CELLS},
totals AS (
    SELECT feature, count(*) AS n, sum(target) AS k, avg(target) AS r,
        count(*) FILTER (value IS NULL) AS null_n,
        count(*) FILTER (value IS NULL AND target = 1) AS null_k
    FROM labelled GROUP BY feature),
thresholds AS (
    SELECT DISTINCT feature, value AS threshold,
        count(*) OVER up_to AS below_n, sum(target) OVER up_to AS below_k
    FROM labelled WHERE value IS NOT NULL WINDOW up_to AS (PARTITION BY feature ORDER BY value)),
candidates AS (
    SELECT feature, threshold, missing_left,
        below_n + if(missing_left, null_n, 0) AS ln,
        below_k + if(missing_left, null_k, 0) AS lk,
        pow(ln * r - lk, 2) / (ln * r * (1 - r) + 2)
            + pow((n - ln) * r - (k - lk), 2) / ((n - ln) * r * (1 - r) + 2) AS gain
    FROM thresholds JOIN totals USING (feature), unnest([false, true]) sides(missing_left)
    WHERE ln >= 40 AND n - ln >= 40)
SELECT feature, threshold, missing_left, gain, ln AS left_customers, lk::BIGINT AS left_positives
FROM (FROM candidates QUALIFY gain >= max(gain) OVER (PARTITION BY feature) * (1 - 1e-9))
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold, missing_left) = 1"""

FEATURE_DRIFT = f"""
WITH latest AS MATERIALIZED (
    SELECT *, true AS in_train FROM {shared.feature_cells("train_statements")}
    WHERE statistic = 'x_last'
    UNION ALL
    SELECT *, false FROM {shared.feature_cells("test_statements")} WHERE statistic = 'x_last'),
sorted AS (
    SELECT column_name, list(value ORDER BY value) AS xs FROM latest
    WHERE in_train AND NOT of_category AND value IS NOT NULL GROUP BY column_name),
deciles AS (
    SELECT column_name, list_distinct([xs[ceil(k * len(xs) / 10)::INT] FOR k IN range(1, 10)])
        AS edges
    FROM sorted),
counts AS (
    SELECT column_name,
        CASE WHEN of_category OR spelling IS NULL THEN spelling
             ELSE len([e FOR e IN coalesce(edges, []) IF e < value])::VARCHAR END AS bin,
        count(*) FILTER (in_train) AS train, count(*) FILTER (NOT in_train) AS test
    FROM latest LEFT JOIN deciles USING (column_name) GROUP BY 1, 2),
shares AS (
    SELECT *, train / sum(train) OVER whole AS train_share,
        test / sum(test) OVER whole AS test_share,
        greatest(train_share, 1e-4) AS a, greatest(test_share, 1e-4) AS b
    FROM counts WINDOW whole AS (PARTITION BY column_name))
SELECT column_name, count(*)::INT AS bins, sum((a - b) * ln(a / b)) AS psi,
    sum(if(bin IS NULL, train_share, 0)) AS train_missing,
    sum(if(bin IS NULL, test_share, 0)) AS test_missing
FROM shares GROUP BY column_name"""

FEATURE_CORRELATION = f"""
WITH finite AS MATERIALIZED (
    SELECT customer_id, feature, if(isfinite(value), value, NULL) AS x
    FROM {shared.numeric_feature_cells("train_statements")}),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM finite a JOIN finite b ON a.customer_id = b.customer_id AND a.feature < b.feature)
SELECT feature_a, feature_b, count(x) AS customers,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
         THEN if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) END AS correlation
FROM pairs GROUP BY feature_a, feature_b"""
