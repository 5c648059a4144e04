"""Redelivery handling and latest-state selection.

Payment events may be delivered more than once; copies share ``event_id`` and
are identical.  A payment (``tx_id``) has one to a few status events, and its
current state is the event with the greatest ``ts`` (ties: greatest
``event_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_events(df: DataFrame, columns: Sequence[str] | None = None,
                    key: str = "event_id", identical_copies: bool = True) -> DataFrame:
    """One row per ``key``: redelivered copies are counted once.

    Project first so the shuffle carries only the needed columns.  Copies of
    an event are identical rows, so a plain ``distinct`` over the projection
    removes them; it runs as a hash aggregation with a map-side pass.  With
    ``identical_copies=False`` (rows sharing a key may differ) one row per
    key is kept instead, which needs a sort-based aggregation.  Filters
    applied before this call commute with it because copies are identical.
    """
    if columns is not None:
        cols = list(columns)
        if key not in cols:
            cols.insert(0, key)
        df = df.select(*cols)
    return df.distinct() if identical_copies else df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str | Sequence[str] = "tx_id",
                   order: Sequence[str] = ("ts", "event_id")) -> DataFrame:
    """The row with the greatest ``order`` tuple for each ``key``.

    Planned as a row_number filter, which Spark executes as a partial
    per-partition group limit before the shuffle and a final one after it, so
    each key ships at most one row per input partition.  Redelivered copies
    collapse here as well.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (df.withColumn("_latest_rank", F.row_number().over(w))
              .filter(F.col("_latest_rank") == 1)
              .drop("_latest_rank"))


def latest_payments(events: DataFrame, since: Column | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of each payment, optionally only payments whose latest
    event is at or after ``since``.

    The lower time bound is applied to the events *before* the per-payment
    selection.  That is exact: a payment's latest event is at or after
    ``since`` exactly when any of its events is, and then its latest event is
    among those kept.  So the bound reaches the Parquet scan and only the
    recent slice is shuffled.
    """
    if columns is not None:
        cols = list(dict.fromkeys(["tx_id", "ts", "event_id", *columns]))
        events = events.select(*cols)
    if since is not None:
        events = events.filter(F.col("ts") >= since)
    return latest_per_key(events, "tx_id", ("ts", "event_id"))
