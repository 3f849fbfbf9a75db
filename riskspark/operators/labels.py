"""Parse loan default labels, resolve conflicts and join the labels to features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskspark.functions.scores import VALID_TARGET
from riskspark.functions.sql import aliased_columns, quote
from riskspark.layout import KEY
from riskspark.operators.skew import get_latest_rows, lookup_join
from riskspark.sources.csv_files import KEY_HEADER

# Strip the byte-order mark and trailing carriage return, then split into trimmed, unquoted fields.
_CLEAN_TEXT_SQL = r"regexp_replace(line_text, r'\A\x{FEFF}|\r\z', '')"
_FIELDS_SQL = r"""transform(split(text, ','), f -> regexp_replace(trim(f), r'(?s)\A"(.*)"\z', '$1'))"""

_KEY_POSITION_SQL = f"""CASE fields
    WHEN array('{KEY_HEADER}', 'target') THEN 0
    WHEN array('target', '{KEY_HEADER}') THEN 1 END"""

_LINE_STATUS_SQL = r"""CASE
    WHEN key_position IS NULL THEN 'bad_header'
    WHEN text IS NULL OR trim(text) = '' THEN 'blank'
    WHEN size(fields) != 2 THEN 'bad_shape'
    WHEN NOT fields[key_position] RLIKE r'\A[0-9]{1,18}\z' THEN 'bad_id'
    WHEN fields[1 - key_position] NOT IN ('0', '1') THEN 'bad_target'
    ELSE 'ok' END"""


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return each customer's maximum 0/1 target, so that a recorded default is never lost."""
    valid_labels = labels.filter(f"{KEY} IS NOT NULL AND {VALID_TARGET}")
    return valid_labels.groupBy(KEY).agg(*aliased_columns(target="max(target)"))


def join_resolved_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join features to the resolved labels, adding ``target`` without duplicating rows."""
    return features.join(resolve_labels(labels), KEY)


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one feature row per label row, with its raw target. Unmatched rows are dropped."""
    joined = lookup_join(labels.select(KEY, "target"), features, [KEY])
    return joined.selectExpr(*map(quote, features.columns), "target")


def deduplicate_training_rows(training_rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`attach_labels` output by customer, keeping the highest valid target."""
    return get_latest_rows(training_rows.filter(VALID_TARGET), [KEY], ["target"])


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-header line, adding ``status``, ``customer_id`` and ``target``.

    Each file's header determines the field order. Parsed values are null unless the status is
    ``ok``.
    """
    tokenized = lines.selectExpr("*", f"{_CLEAN_TEXT_SQL} AS text").selectExpr(
        "*", f"{_FIELDS_SQL} AS fields"
    )
    headers = (
        tokenized.filter("line_no = 1")
        .groupBy("file_name")
        .agg(*aliased_columns(key_position=f"min_by({_KEY_POSITION_SQL}, line_id)"))
    )
    return (
        lookup_join(tokenized.filter("line_no > 1"), headers, ["file_name"], "left")
        .selectExpr("*", f"{_LINE_STATUS_SQL} AS status")
        .selectExpr(
            *lines.columns,
            "status",
            f"IF(status = 'ok', BIGINT(fields[key_position]), NULL) AS {KEY}",
            "IF(status = 'ok', INT(fields[1 - key_position]), NULL) AS target",
        )
    )
