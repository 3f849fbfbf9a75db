"""DuckDB reference queries for the exact (non-approximate) audit jobs."""

from riskspark.plans import shared_sql as shared

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{name}' AS column_name,
        '{"numeric" if name in shared.NUMERIC_COLUMNS else "categorical"}' AS column_role,
        count(*) AS n_rows, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
        min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value
    FROM (SELECT {shared.normalize_column(name)} AS x,
              {"x" if name in shared.NUMERIC_COLUMNS else "NULL"}::DOUBLE AS amount
          FROM {dataset}_statements)"""
    for dataset in ("train", "test")
    for name in shared.MEASURE_COLUMNS
)

HISTORY_AUDIT = """
SELECT customer_id,
    count(*) AS n_rows,
    count(DISTINCT statement_id) AS statements,
    count(DISTINCT statement_id) FILTER (s_2 IS NULL) AS undated,
    statements - undated - count(DISTINCT s_2) AS restated,
    min(s_2) AS first_date,
    max(s_2) AS last_date,
    coalesce(date_diff('month', first_date, last_date) + 1
        - count(DISTINCT date_trunc('month', s_2)), 0)::INT AS skipped_months,
    max(statement_id) != last(statement_id ORDER BY s_2 NULLS FIRST, statement_id) AS out_of_order
FROM train_statements WHERE customer_id IS NOT NULL GROUP BY customer_id"""

LABEL_COVERAGE = """
WITH train AS (SELECT customer_id, count(*) AS train_rows FROM train_statements GROUP BY ALL),
test AS (SELECT customer_id, count(*) AS test_rows FROM test_statements GROUP BY ALL),
labelled AS (
    SELECT customer_id, count(*) AS n, count(DISTINCT target) FILTER (target IN (0, 1)) AS classes
    FROM default_labels GROUP BY ALL)
SELECT
    CASE WHEN train_rows IS NULL THEN if(test_rows IS NULL, 'none', 'test')
         ELSE if(test_rows IS NULL, 'train', 'both') END AS cohort,
    CASE WHEN n IS NULL THEN 'absent'
         WHEN classes = 0 THEN 'invalid'
         WHEN classes = 2 THEN 'conflicting'
         WHEN n > 1 THEN 'repeated'
         ELSE 'single' END AS label_state,
    count(*) AS customers,
    coalesce(sum(n), 0)::BIGINT AS label_rows,
    (coalesce(sum(train_rows), 0) + coalesce(sum(test_rows), 0))::BIGINT AS statement_rows
FROM train FULL JOIN test USING (customer_id) FULL JOIN labelled USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY ALL"""
