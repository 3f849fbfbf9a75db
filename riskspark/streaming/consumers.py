"""Streaming queries that incrementally update stored tables.

Each consumer stores its tables and checkpoint in one folder. When restarted on that folder it
resumes from the checkpoint, and batch replays are idempotent. No watermarks are used: statements
can arrive months late and labels years late, and none may be dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskspark.functions.numeric import nan_as_null
from riskspark.functions.scores import (
    VALID_TARGET,
    VALID_TARGET_AND_PREDICTION,
    ROW_LOG_LOSS,
    VALID_PREDICTION,
)
from riskspark.functions.sql import aliased_columns
from riskspark.layout import KEY, Layout
from riskspark.learning.ensemble import Ensemble
from riskspark.operators.features import feature_exprs, features_from_summaries
from riskspark.operators.incremental import (
    CustomerSummaryTable,
    IncrementalFeatureTable,
)
from riskspark.operators.merging import StatementStore
from riskspark.sources.files import Folder
from riskspark.sources.stored_table import StoredTable

# A statement is late if it is loaded more than this many days after its statement date.
MAX_ON_TIME_DAYS = 7


class Consumer(ABC):
    """Base class for streaming queries that write their results to ``table``."""

    def __init__(self, folder: Folder, table: StoredTable) -> None:
        self._progress = folder / "progress"
        self.table = table

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams; the caller sets a trigger and calls ``start()``."""
        return (
            self._changes(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._progress.path)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
        )

    @abstractmethod
    def _changes(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch. By default its rows are already aggregated and are upserted."""
        self.table.upsert(batch_df)


class FeatureUpdater(Consumer):
    """Incrementally updates each customer's features as statements arrive."""

    def __init__(self, folder: Folder, layout: Layout) -> None:
        self._features = IncrementalFeatureTable(folder, layout)
        super().__init__(folder, self._features.table)

    def _changes(self, statements: DataFrame) -> DataFrame:
        return statements

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Update the features of the customers in a micro-batch of statements."""
        self._features.apply(batch_df, batch_name)


class CustomerScorer(Consumer):
    """Rescores a customer from their full history whenever a new statement arrives for them."""

    def __init__(self, folder: Folder, layout: Layout, model: Ensemble) -> None:
        super().__init__(
            folder, StoredTable(folder / "predictions", key=[KEY], bucketed=True)
        )
        # All columns are summarised, so the model can be swapped without replaying the stream.
        self._histories = CustomerSummaryTable(folder / "summaries", layout)
        self._layout = layout
        self._probability = model.probability(feature_exprs(layout))

    def _changes(self, statements: DataFrame) -> DataFrame:
        return statements

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Rescore the customers in a micro-batch of statements."""
        last_date_expr = f"newest[0].at.{self._layout.order[0]} AS last_date"
        summaries = self._histories.absorb(batch_df, batch_name).selectExpr(
            "*", last_date_expr
        )
        features = features_from_summaries(
            summaries, self._layout, keep=["n_rows", "last_date"]
        )
        scored_df = features.select(
            KEY, self._probability.alias("prediction"), "n_rows", "last_date"
        )
        self.table.upsert(scored_df)


class StatementIngestor(Consumer):
    """Ingests each statement exactly once and tracks monthly volume, lateness and missing values.

    Statements are deduplicated against the stored table by statement month. Using streaming state
    instead would require retaining every statement id indefinitely.
    """

    def __init__(self, folder: Folder, layout: Layout) -> None:
        super().__init__(folder, StoredTable(folder / "months"))
        self.statements = StatementStore(folder, layout, accept_empty=True)

    def _changes(self, statements: DataFrame) -> DataFrame:
        return statements

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Store the new statements in a micro-batch and update the monthly metrics."""
        if self.table.has_taken(batch_name):
            return
        delay_expr = "datediff(DATE(loaded_at), s_2)"
        metrics_df = self.statements.load(batch_df, batch_name).selectExpr(
            "statement_month",
            "1L AS statements",
            f"BIGINT({delay_expr} > {MAX_ON_TIME_DAYS}) AS late_statements",
            f"{delay_expr} AS max_delay_days",
            "missing_values",
        )
        if self.table.exists():
            metrics_df = metrics_df.unionByName(self.table.read())
        agg_exprs = aliased_columns(
            statements="sum(statements)",
            late_statements="sum(late_statements)",
            max_delay_days="max(max_delay_days)",
            missing_values="sum(missing_values)",
        )
        self.table.replace(
            metrics_df.groupBy("statement_month").agg(*agg_exprs), batch_name
        )


class LabelMatcher(Consumer):
    """Tracks the customers that have both a statement and a label, regardless of arrival order.

    Both streams are unioned into one aggregation with small per-customer state. A stream-stream
    join would buffer every row, and duplicate labels would fan out the statements.
    """

    def __init__(self, folder: Folder) -> None:
        table = StoredTable(folder / "trainable_customers", key=[KEY], bucketed=True)
        super().__init__(folder, table)

    def _changes(self, statements: DataFrame, labels: DataFrame) -> DataFrame:
        events = statements.selectExpr(
            KEY, "statement_id", "s_2", f"{nan_as_null('p_2', 'float')} AS p_2"
        ).unionByName(
            labels.filter(VALID_TARGET).select(KEY, "target"), allowMissingColumns=True
        )
        return (
            events.filter(f"{KEY} IS NOT NULL")
            .groupBy(KEY)
            .agg(
                *aliased_columns(
                    target="max(target)",
                    label_rows="count(target)",
                    statement_rows="count(statement_id)",
                    last_date="max(s_2)",
                    p_2_last="max_by(p_2, IF(p_2 IS NULL, NULL, struct(s_2, statement_id)))",
                )
            )
            .filter("label_rows > 0 AND statement_rows > 0")
        )


class ScoreMonitor(Consumer):
    """Tracks each model's daily volume, invalid predictions, mean probability and log-loss."""

    def __init__(self, folder: Folder) -> None:
        key_cols = ["model_name", "dataset", "score_date"]
        super().__init__(folder, StoredTable(folder / "daily_scores", key=key_cols))

    def _changes(self, scores: DataFrame) -> DataFrame:
        return scores.groupBy(
            "model_name", "dataset", F.expr("DATE(scored_at) AS score_date")
        ).agg(
            *aliased_columns(
                n_rows="count(*)",
                invalid_rows=f"count(*) - count_if({VALID_PREDICTION})",
                mean_prediction=f"avg(IF({VALID_PREDICTION}, prediction, NULL))",
                rated_rows=f"count_if({VALID_TARGET_AND_PREDICTION})",
                log_loss=f"avg(IF({VALID_TARGET_AND_PREDICTION}, {ROW_LOG_LOSS}, NULL))",
            )
        )
