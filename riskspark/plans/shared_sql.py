"""DuckDB SQL fragments that define the expected results of the jobs.

The SQL implements each definition naively, with full-partition windows and pairwise joins, and
shares no logic with the jobs. It is meant for validating small datasets, not for running at scale.
"""

from __future__ import annotations

from riskspark.layout import CATEGORICAL
from riskspark.sources.tables import STATEMENT_COLUMNS

_METADATA_COLUMNS = ("statement_id", "customer_id", "s_2", "loaded_at")
MEASURE_COLUMNS = [name for name in STATEMENT_COLUMNS if name not in _METADATA_COLUMNS]
NUMERIC_COLUMNS = [name for name in MEASURE_COLUMNS if name not in CATEGORICAL]
INTEGER_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if STATEMENT_COLUMNS[name].endswith("int")
)
STRING_COLUMNS = tuple(
    name for name in MEASURE_COLUMNS if STATEMENT_COLUMNS[name] == "string"
)

LABELS = """(
    SELECT customer_id, max(target) AS target FROM default_labels
    WHERE customer_id IS NOT NULL AND target IN (0, 1) GROUP BY customer_id)"""

VALID_LABELLED_SCORES = (
    "(FROM past_scores WHERE target IN (0, 1) AND prediction BETWEEN 0 AND 1)"
)
OUT_OF_FOLD_SCORES = f"(FROM {VALID_LABELLED_SCORES} WHERE dataset = 'oof')"
ROW_LOG_LOSS = "-ln(greatest(if(target = 1, prediction, 1 - prediction), 1e-15))"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null.

    The check uses the string representation because DuckDB may constant-fold ``isnan`` to false
    based on Parquet statistics, which exclude NaN.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def normalize_column(column: str) -> str:
    """Return SQL for a statement column with NaN replaced by null and -0.0 by 0.0."""
    is_float = STATEMENT_COLUMNS[column] in ("float", "double")
    return (
        f"if({nan_to_null(column)} = 0, 0, {nan_to_null(column)})"
        if is_float
        else column
    )


MISSING_VALUE_COUNT = " + ".join(
    f"({normalize_column(name)} IS NULL)::INT" for name in MEASURE_COLUMNS
)


def to_half_precision(expr: str) -> str:
    """Return SQL that rounds to the nearest half-precision (binary16) value."""
    spacing = f"pow(2, greatest(floor(log2(abs({expr}))), -14) - 10)"
    return f"""CASE WHEN {expr} = 0 THEN 0
        WHEN abs({expr}) >= 65520 THEN sign({expr}) * 'inf'::DOUBLE
        ELSE round_even({expr} / {spacing}, 0) * {spacing} END"""


def _with_recency_rank(statements: str, key: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY {key} ORDER BY s_2 DESC NULLS LAST, statement_id DESC) AS age
        FROM {statements} WHERE customer_id IS NOT NULL)"""


def numeric_statistics(statements: str, key: str = "customer_id") -> str:
    """Return SQL for all statistics per key and numeric column, as doubles at storage precision."""

    def to_float_precision(expr: str) -> str:
        narrowed = (
            f"coalesce(try_cast({expr} AS FLOAT)::DOUBLE, ({expr}) * 'inf'::DOUBLE)"
        )
        return f"if(isnan({expr}), NULL, {narrowed})"

    def to_column_precision(expr: str) -> str:
        return (
            f"if(column_name IN {INTEGER_COLUMNS}, {expr}, {to_float_precision(expr)})"
        )

    excluded_columns = ", ".join(
        sorted({*_METADATA_COLUMNS, *CATEGORICAL, *key.split(", "), "age"})
    )
    return f"""(
        WITH cells AS (
            SELECT {key}, age, column_name, {nan_to_null("raw")} AS x,
                x - avg(x) OVER (PARTITION BY {key}, column_name) AS gap
            FROM (SELECT {key}, age, COLUMNS(* EXCLUDE ({excluded_columns}))::DOUBLE
                  FROM {_with_recency_rank(statements, key)})
            UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE ({key}, age))))),
        levels AS (
            SELECT {key}, column_name,
                {to_float_precision("sum(x) / count(x)")} AS x_mean,
                CASE WHEN count(x) < 2 THEN NULL
                     WHEN min(x) = max(x) THEN 0
                     ELSE {to_float_precision("pow(sum(gap * gap) / (count(x) - 1), 0.5)")} END AS x_std,
                {to_column_precision("min(x)")} AS x_min,
                {to_column_precision("max(x)")} AS x_max,
                {to_column_precision("arg_min(x, age)")} AS x_last,
                {to_float_precision("max(x) FILTER (age = 1) - max(x) FILTER (age = 2)")} AS x_diff1
            FROM cells GROUP BY {key}, column_name)
        SELECT *,
            if(column_name IN {INTEGER_COLUMNS}, NULL,
               {to_float_precision("round_even((x_last * 100)::FLOAT::DOUBLE, 0) / 100")}) AS x_last_round2,
            {to_float_precision("x_last::FLOAT::DOUBLE - x_mean")} AS x_last_mean_diff
        FROM levels)"""


def category_statistics(statements: str, key: str = "customer_id") -> str:
    """Return SQL for the counts and the latest category per key and categorical column."""
    unpivoted_sql = " UNION ALL ".join(f"""SELECT {key}, age, '{name}' AS column_name,
                {"NULL" if name in STRING_COLUMNS else normalize_column(name)}::DOUBLE AS number,
                {normalize_column(name)}::VARCHAR AS spelling
            FROM aged""" for name in CATEGORICAL)
    return f"""(
        WITH aged AS {_with_recency_rank(statements, key)}
        SELECT {key}, column_name,
            count(spelling) AS x_count,
            count(DISTINCT spelling) AS x_nunique,
            arg_min(number, age) AS number_value,
            arg_min(spelling, age) AS spelling,
            if(column_name IN {STRING_COLUMNS}, arg_min(spelling, age), NULL) AS text_value
        FROM ({unpivoted_sql}) GROUP BY {key}, column_name)"""


STORED_FEATURES = [
    *[
        f"{name}_{stat}"
        for name in NUMERIC_COLUMNS
        for stat in ("mean", "std", "min", "max", "last")
    ],
    *[
        f"{name}_{stat}"
        for name in CATEGORICAL
        for stat in ("count", "last", "nunique")
    ],
    *[f"{name}_diff1" for name in NUMERIC_COLUMNS],
]
MODEL_INPUTS = [
    *STORED_FEATURES,
    *[f"{name}_last_round2" for name in NUMERIC_COLUMNS if name not in INTEGER_COLUMNS],
    *[f"{name}_last_mean_diff" for name in NUMERIC_COLUMNS],
]


def feature_cells(statements: str, key: str = "customer_id") -> str:
    """Return SQL for the features in long format, one row per key and model input.

    Each row has a 1-based ``position``, the ``value``, its string form ``spelling`` and type flags.
    """
    return f"""(
        WITH classes AS {category_statistics(statements, key)},
        cells AS (
            SELECT {key}, column_name, statistic, value, false AS of_category,
                column_name NOT IN {INTEGER_COLUMNS}
                    OR statistic NOT IN ('x_min', 'x_max', 'x_last') AS is_float,
                if(is_float, value::FLOAT::VARCHAR, value::BIGINT::VARCHAR) AS spelling
            FROM {numeric_statistics(statements, key)}
            UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS('^x_')))
            UNION ALL
            SELECT {key}, column_name, 'x_last', number_value, true, false, spelling FROM classes
            UNION ALL
            SELECT {key}, column_name, statistic, n, true, false, n::VARCHAR
            FROM classes UNPIVOT (n FOR statistic IN (x_count, x_nunique)))
        SELECT cells.*, feature, position, position <= {len(STORED_FEATURES)} AS is_stored
        FROM cells JOIN unnest({MODEL_INPUTS}) WITH ORDINALITY AS inputs(feature, position)
            ON feature = column_name || statistic[2:])"""


def numeric_feature_cells(statements: str) -> str:
    """Return SQL for the stored features of numeric columns, in long format."""
    return f"(FROM {feature_cells(statements)} WHERE is_stored AND NOT of_category)"


def packed_features(statements: str, key: str = "customer_id") -> str:
    """Return SQL for each key's stored numeric features as a list, then its latest string values."""
    string_features = tuple(f"{name}_last" for name in STRING_COLUMNS)
    string_exprs = ", ".join(
        f"max(spelling) FILTER (feature = '{name}') AS {name}"
        for name in string_features
    )
    return f"""(
        SELECT {key}, list(value ORDER BY position) FILTER (feature NOT IN {string_features}) AS features,
            {string_exprs}
        FROM {feature_cells(statements, key)} WHERE is_stored GROUP BY {key})"""


CATEGORY_CODES = f"""(
    SELECT column_name,
        (row_number() OVER (PARTITION BY column_name
            ORDER BY number_value NULLS LAST, text_value NULLS LAST) - 1)::INT AS code,
        number_value, text_value, count(*) AS customers, sum(target)::BIGINT AS positives
    FROM {category_statistics("train_statements")} JOIN {LABELS} USING (customer_id)
    GROUP BY column_name, number_value, text_value)"""


def encoded_categories(statements: str) -> str:
    """Return SQL for the code per customer and categorical column, null if unseen in training."""
    return f"""(
        SELECT customer_id, seen.column_name, code
        FROM {category_statistics(statements)} seen LEFT JOIN {CATEGORY_CODES} known
            ON seen.column_name = known.column_name
            AND seen.number_value IS NOT DISTINCT FROM known.number_value
            AND seen.text_value IS NOT DISTINCT FROM known.text_value)"""


def lorenz_points(scores: str, group_by: str, tie_breaker: str) -> str:
    """Return SQL that adds cumulative weight and defaults under the actual and ideal rankings."""
    return f"""(
        SELECT *,
            (sum(weight) OVER ranking)::BIGINT AS cum_weight,
            (sum(target) OVER ranking)::BIGINT AS cum_positives,
            sum(weight) OVER ideal AS ideal_weight,
            sum(target) OVER ideal AS ideal_positives,
            sum(weight) OVER (PARTITION BY {group_by}) AS all_weight,
            nullif(sum(target) OVER (PARTITION BY {group_by}), 0) AS all_positives,
            floor(0.04 * all_weight)::BIGINT AS budget
        FROM (SELECT *, if(target = 0, 20, 1) AS weight FROM {scores})
        WINDOW
            ranking AS (
                PARTITION BY {group_by} ORDER BY prediction DESC, {tie_breaker} ROWS UNBOUNDED PRECEDING),
            ideal AS (PARTITION BY {group_by} ORDER BY target DESC, {tie_breaker} ROWS UNBOUNDED PRECEDING))"""


def metrics(
    scores: str, group_by: str, tie_breaker: str = "customer_id DESC, score_id DESC"
) -> str:
    """Return SQL for all ranking metrics and the log-loss per group."""
    has_both_classes = "count(DISTINCT target) = 2"
    gini_expr = (
        "sum(weight * (cum_positives / all_positives - cum_weight / all_weight))"
    )
    ideal_gini_expr = (
        "sum(weight * (ideal_positives / all_positives - ideal_weight / all_weight))"
    )
    return f"""(
        SELECT {group_by},
            count(*) AS n_rows,
            sum(target)::BIGINT AS positives,
            max(budget) AS budget,
            count(*) FILTER (cum_weight <= budget) AS cut_rows,
            count(*) FILTER (cum_weight <= budget AND target = 1) AS cut_positives,
            if({has_both_classes}, cut_positives / positives, NULL) AS capture_rate,
            if({has_both_classes}, {gini_expr}, NULL) AS weighted_gini,
            if({has_both_classes}, {ideal_gini_expr}, NULL) AS ideal_gini,
            weighted_gini / ideal_gini AS normalized_gini,
            (capture_rate + normalized_gini) / 2 AS risk_score,
            avg({ROW_LOG_LOSS}) AS log_loss
        FROM {lorenz_points(scores, group_by, tie_breaker)} GROUP BY {group_by})"""


def pairwise_auc(scores: str, group_by: str, score_column: str = "prediction") -> str:
    """Return SQL for the ROC AUC per group, comparing every positive with every negative."""
    return f"""(
        WITH scored AS {scores}
        SELECT {group_by}, avg((bad.{score_column} > good.{score_column})::INT + (bad.{score_column} = good.{score_column})::INT / 2)
            AS auc
        FROM scored bad JOIN scored good USING ({group_by})
        WHERE bad.target = 1 AND good.target = 0 GROUP BY {group_by})"""


PRODUCTION_TREES = """(
    FROM saved_trees WHERE model_name = 'dart_main' QUALIFY fold = max(fold) OVER ())"""


def tree_scores(trees: str, long_features: str, key: str = "customer_id") -> str:
    """Return SQL for the ``margin``, ``prediction`` and reached ``leaves`` per key and fold model."""
    join_condition = " AND ".join(
        f"cell.{name} = walk.{name}" for name in key.split(", ")
    )
    qualified_keys = ", ".join(f"walk.{name}" for name in key.split(", "))
    return f"""(
        WITH RECURSIVE cell AS MATERIALIZED {long_features},
        node AS MATERIALIZED (
            SELECT tree_id, model_name, fold, round_no, weight,
                generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, max_depth := 2)
            FROM {trees}),
        walk AS (
            SELECT {key}, tree_id, 0 AS node_no FROM (SELECT DISTINCT {key} FROM cell), {trees}
            UNION ALL
            SELECT {qualified_keys}, tree_id, if(
                CASE WHEN cell.spelling IS NULL THEN missing_left
                     WHEN categories IS NOT NULL THEN list_contains(categories, cell.spelling)
                     ELSE cell.value <= threshold END, left_node, right_node)
            FROM walk JOIN node USING (tree_id, node_no)
            LEFT JOIN cell ON {join_condition} AND cell.feature = node.feature
            WHERE node.feature IS NOT NULL)
        SELECT {key}, model_name, fold,
            list_sum(list(weight * coalesce(leaf_value, 0) ORDER BY round_no, tree_id)) AS margin,
            1 / (1 + exp(-margin)) AS prediction,
            list(node_no ORDER BY round_no, tree_id) AS leaves
        FROM walk JOIN node USING (tree_id, node_no)
        WHERE feature IS NULL GROUP BY {key}, model_name, fold)"""


# Point-in-time join: pair each of a customer's month ends with the scoring statements loaded by then.
MONTH_END_STATEMENTS = """(
    SELECT * FROM test_statements
    JOIN (SELECT DISTINCT customer_id, last_day(loaded_at::DATE) AS as_of FROM test_statements)
        USING (customer_id)
    WHERE loaded_at::DATE <= as_of)"""
