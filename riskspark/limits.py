"""Size thresholds at which operators switch strategy. Each can be set in the session config."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark config setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum statements per customer to aggregate in a single chunk.
MAX_HISTORY_ROWS = Limit("spark.riskspark.historyRows", 1_000)
# Maximum number of skewed keys to broadcast when isolating their rows.
MAX_HEAVY_KEYS = Limit("spark.riskspark.heavyKeys", 200_000)
# Maximum rows per join key to send through a shuffle join.
MAX_JOIN_KEY_ROWS = Limit("spark.riskspark.joinKeyRows", 20_000)
# Maximum rows in an incoming batch whose keys are broadcast to avoid shuffling a stored table.
DELIVERY_ROWS = Limit("spark.riskspark.deliveryRows", 2_000_000)
# Number of buckets for a new customer table; 0 means the number of shuffle partitions.
KEY_BUCKETS = Limit("spark.riskspark.keyBuckets", 0)
# Groups up to this size are always ranked in a single partition.
RANKING_ROWS = Limit("spark.riskspark.rankingRows", 20_000)
# Maximum dictionary entries to inline in a projection instead of joining.
MAX_INLINE_CODES = Limit("spark.riskspark.inlineCodes", 1_000)
# Maximum bytes of raw rows that a training task buffers to shuffle instead of larger histograms.
MAX_COLLECTED_BYTES = Limit("spark.riskspark.collectedBytes", 128 * 2**20)
# Maximum bytes of histograms that a training task builds per pass.
MAX_HISTOGRAM_BYTES = Limit("spark.riskspark.histogramBytes", 256 * 2**20)
# Maximum rows in a tree's open leaves to send to a single task instead of larger histograms.
MAX_GATHERED_ROWS = Limit("spark.riskspark.gatheredRows", 20_000)
# Training margins are checkpointed again once a model's newer trees total this many evaluations.
MAX_REEVALUATED_TREES = Limit("spark.riskspark.rewalkedTrees", 500)
# Maximum trees to broadcast to the executors when updating stored training margins.
MAX_BROADCAST_TREES = Limit("spark.riskspark.shippedTrees", 2_000)
# Maximum tree nodes to send to the executors per scoring pass.
MAX_MODEL_NODES = Limit("spark.riskspark.modelNodes", 4_000_000)
# Maximum number of models for a job that compares or fits whole models.
MAX_MODELS = Limit("spark.riskspark.models", 10_000)


def collect_models(models_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per model, raising if it exceeds ``MAX_MODELS`` rows."""
    max_models = MAX_MODELS.of(models_df.sparkSession)
    rows = models_df.orderBy(*models_df.columns).limit(max_models + 1).collect()
    if len(rows) > max_models:
        raise ValueError(
            f"more than {max_models} models; raise {MAX_MODELS.key} if that is intended"
        )
    return rows
