"""Hash-based sampling of bounded size for model fitting."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame


def prefilter_by_hash(
    df: DataFrame, row_hash: Column, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Filter on the 64-bit ``row_hash`` with a threshold that keeps somewhat over ``max_rows`` rows.

    Selecting the lowest hashes from this subset rather than from all ``total_rows`` rows avoids
    having every task send a full sample. Rows with equal hashes are kept or dropped together.
    """
    fraction = (1.5 * max_rows + 10 * math.sqrt(max_rows)) / max(
        df.count() if total_rows is None else total_rows, 1
    )
    return df if fraction >= 1 else df.filter(row_hash < int((fraction - 0.5) * 2**64))


def sample_by_hash(
    df: DataFrame, row_hash: Column, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by ``row_hash``, independent of partitioning."""
    return (
        prefilter_by_hash(df, row_hash, max_rows, total_rows)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
