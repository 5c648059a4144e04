"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check runs a count on this (small, reference) side only.  A larger
    side is returned unmarked and the join falls back to a shuffle join, so
    a reference table that grows past the bound degrades gracefully instead
    of exhausting executor memory."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
