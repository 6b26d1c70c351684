"""Join helpers: broadcast only a side whose size has been checked, and none at every step of a loop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables and per-district tables stay far below this many rows.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows, else leave it to a
    shuffle join. The check reads at most ``max_rows + 1`` rows, so it stays cheap on the
    small side and never scans a large one in full."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` for a shuffle join, even where Spark finds it small enough to broadcast. A
    broadcast passes through the driver, which adds up when a loop joins a table at every step."""
    return df.hint("merge")
