"""DuckDB reference queries for the loading jobs."""

from riskspark.plans import shared_sql as shared

LOADED_STATEMENTS = f"""
SELECT statement_id, customer_id, s_2,
    CASE WHEN customer_id IS NULL THEN 'no_customer'
         WHEN s_2 IS NULL THEN 'no_date'
         WHEN missing_values = {len(shared.MEASURE_COLUMNS)} THEN 'empty'
         ELSE 'ok' END AS status,
    count(*) AS copies, missing_values
FROM (SELECT *, {shared.MISSING_VALUE_COUNT} AS missing_values FROM train_statements)
GROUP BY ALL"""

CURRENT_STATEMENTS = f"""
SELECT customer_id, s_2, statement_id,
    count(DISTINCT statement_id) OVER (PARTITION BY customer_id, s_2) AS versions,
    {shared.normalize_column("p_2")} AS p_2, d_39, d_63
FROM train_statements WHERE customer_id IS NOT NULL AND s_2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, s_2 ORDER BY statement_id DESC) = 1"""

_PARSED_LINES = """(
    WITH unmarked AS (
        SELECT *, if(starts_with(line_text, chr(65279)), line_text[2:], line_text) AS body
        FROM label_lines),
    split AS (
        SELECT *, if(ends_with(body, chr(13)), left(body, -1), body) AS line,
            [if(f LIKE '"%"', f[2:-2], f) FOR f IN [trim(g, ' ') FOR g IN string_split(line, ',')]]
                AS fields
        FROM unmarked),
    headers AS (
        SELECT file_name, list_position(fields, 'customer_ID') AS id_at FROM split
        WHERE line_no = 1
        QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
            AND list_sort(fields) = ['customer_ID', 'target'])
    SELECT line_id, file_name, line_no, delivered_at,
        CASE WHEN id_at IS NULL THEN 'bad_header'
             WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
             WHEN len(fields) != 2 THEN 'bad_shape'
             WHEN NOT regexp_full_match(fields[id_at], '[0-9]{1,18}') THEN 'bad_id'
             WHEN fields[3 - id_at] NOT IN ('0', '1') THEN 'bad_target'
             ELSE 'ok' END AS status,
        if(status = 'ok', try_cast(fields[id_at] AS BIGINT), NULL) AS customer_id,
        if(status = 'ok', try_cast(fields[3 - id_at] AS INT), NULL) AS target
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1)"""

PARSED_LABEL_LINES = f"SELECT * EXCLUDE (delivered_at) FROM {_PARSED_LINES}"

MERGED_LABELS = f"""
WITH newest AS (
    FROM {_PARSED_LINES} WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1)
SELECT customer_id, coalesce(newest.target, former.target) AS target,
    CASE WHEN former.target IS NULL THEN 'inserted'
         WHEN newest.target != former.target THEN 'updated'
         WHEN newest.target = former.target THEN 'confirmed'
         ELSE 'kept' END AS outcome,
    file_name AS source_file
FROM {shared.LABELS} former FULL JOIN newest USING (customer_id)"""
