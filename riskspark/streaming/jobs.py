"""Jobs that replay an input table through a streaming consumer and return its stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.layout import KEY
from riskspark.operators.features import packed_feature_exprs
from riskspark.plans.scoring import PRODUCTION_MODEL, load_saved_model
from riskspark.sources.csv_files import LABELS
from riskspark.sources.tables import read_statements, read_table
from riskspark.sources.workspace import resolve_output_folder
from riskspark.streaming.consumers import (
    CustomerScorer,
    FeatureUpdater,
    LabelMatcher,
    ScoreMonitor,
    StatementIngestor,
)
from riskspark.streaming.replay import FileFeed, replay


def stream_customer_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the features of scoring customers from a stream of statements.

    Late-arriving statements are ordered by statement date, so the result matches the batch job.
    """
    statements, layout = read_statements(spark, input_dir, "test_statements")
    folder = resolve_output_folder(spark, output_dir) / "feature_stream"
    feed = FileFeed(folder / "statement_feed", statements, spread_by="statement_id")
    return replay(FeatureUpdater(folder, layout), feed).selectExpr(
        KEY, *packed_feature_exprs(layout)
    )


def stream_score_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Maintain the latest prediction for each customer, rescoring whenever a statement arrives.

    The final predictions match batch scoring of the full table.
    """
    model = load_saved_model(spark, input_dir, model_name)
    statements, layout = read_statements(spark, input_dir, "test_statements")
    folder = resolve_output_folder(spark, output_dir) / "scoring_stream"
    feed = FileFeed(folder / "statement_feed", statements, spread_by="statement_id")
    return replay(CustomerScorer(folder, layout, model), feed)


def stream_statement_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest statements exactly once and monitor volume, lateness and missing values by month.

    Statements with a null customer or date are quarantined. Late statements are never dropped.
    """
    statements, layout = read_statements(spark, input_dir, "train_statements")
    folder = resolve_output_folder(spark, output_dir) / "intake_stream"
    feed = FileFeed(folder / "statement_feed", statements, spread_by="statement_id")
    return replay(StatementIngestor(folder, layout), feed)


def stream_label_matching(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the statement and label streams to maintain the table of trainable customers.

    A customer appears once both a statement and a 0/1 label have arrived, in either order.
    Conflicting labels resolve to the maximum.
    """
    statements = read_table(spark, input_dir, "train_statements")
    labels = read_table(spark, input_dir, "default_labels")
    folder = resolve_output_folder(spark, output_dir) / "label_stream"
    projected_df = statements.select("statement_id", KEY, "s_2", "p_2")
    return replay(
        LabelMatcher(folder),
        FileFeed(folder / "statement_feed", projected_df, spread_by="statement_id"),
        FileFeed(folder / "label_feed", labels, spread_by=KEY, csv=LABELS),
    )


def stream_score_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a stream of predictions: daily volume, invalid values, mean and log-loss per model.

    Rows are aggregated by event date, so late data can still update the metrics of earlier days.
    """
    scores = read_table(spark, input_dir, "past_scores")
    folder = resolve_output_folder(spark, output_dir) / "score_stream"
    return replay(
        ScoreMonitor(folder),
        FileFeed(folder / "score_feed", scores, spread_by="score_id"),
    )
