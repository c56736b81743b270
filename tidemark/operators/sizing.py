"""Broadcast decisions made on measured sizes, never on assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count stops early: it reads at most ``max_rows + 1`` rows. A larger
    side is left to Spark's own join choice (sort-merge, or adaptive broadcast
    if it turns out small at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
