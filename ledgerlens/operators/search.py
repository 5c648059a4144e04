"""Sorting, paging and hit totals.

Top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition: no full sort.  A position
over a whole table is numbered without funnelling rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import fresh_path

# Hits returned by default, and the largest page a search may ask for.
DEFAULT_SIZE = 10
DEFAULT_MAX_SIZE = 100
MAX_SIZE_LIMIT = 500


def sort_key(field: str, descending: bool = False) -> Column:
    """Sort key with missing values last in either direction."""
    c = F.col(field)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def sort_hits(df: DataFrame, keys: Sequence[tuple[str, bool]], tie_break: str | None = None
              ) -> DataFrame:
    """Sort by ``(field, descending)`` keys, missing values last, with a
    unique tie-break column ascending."""
    order = [sort_key(f, d) for f, d in keys]
    if tie_break:
        order.append(F.col(tie_break).asc())
    return df.orderBy(*order)


def clamp_size(size: int = DEFAULT_SIZE, max_size: int = DEFAULT_MAX_SIZE) -> int:
    """Page size actually served: ``min(size, max_size)`` with ``max_size``
    itself clamped to 1..500."""
    cap = min(max(int(max_size), 1), MAX_SIZE_LIMIT)
    return max(0, min(int(size), cap))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank"
          ) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.  The ranking
    window runs over at most ``k`` rows after the limit."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def limit_hits(df: DataFrame, order: Sequence[Column], size: int = DEFAULT_SIZE,
               max_size: int = DEFAULT_MAX_SIZE, rank_col: str | None = "rank") -> DataFrame:
    """A page of hits: the served size is clamped by :func:`clamp_size`."""
    return top_k(df, order, clamp_size(size, max_size), rank_col)


def total_hits(df: DataFrame, distinct_key: str | None = None) -> DataFrame:
    """Exact number of matches as a one-row DataFrame, never capped."""
    if distinct_key:
        return df.select(F.count_distinct(distinct_key).alias("total"))
    return df.select(F.count(F.lit(1)).alias("total"))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in a total ``order`` (the order must end
    with a unique key), numbered in parallel.

    The table is range-partitioned by the sort; each sorted partition numbers
    its rows locally, and a prefix sum over the per-partition row counts (one
    row per partition, a size bound known in advance) gives the offsets.
    """
    # Written once: a second evaluation of the sort may cut its ranges elsewhere.
    path = fresh_path(df.sparkSession, "positions")
    df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()).write.parquet(path)
    sorted_df = df.sparkSession.read.parquet(path)
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's index within the partition in the lower 33.
    with_part = (sorted_df
                 .withColumn("_part", F.shiftright(F.col("_mono"), 33))
                 .withColumn("_local", F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    out = with_part.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
               .drop("_mono", "_part", "_local", "_offset"))


def ordered_steps(df: DataFrame, key: str, order: Sequence[Column], step_col: str = "step",
                  previous: Sequence[str] = (), prefix: str = "prev_") -> DataFrame:
    """Number the rows of each ``key`` from 1 in ``order`` (which must make
    rows unique within a key) and attach the previous row's ``previous``
    columns (NULL at step 1).

    Built for keys of any size: rows get parallel global positions in
    ``(key, order)`` order (:func:`with_position`), a key's first position
    is a map-side-combined minimum, and the previous row is found by an
    equi-join on position, so no key is ever gathered into one task.  The
    join back to each key's first position has one row per key on its small
    side, which adaptive execution splits when a key is skewed.  ``key``
    must not be NULL."""
    pos = with_position(df, [F.col(key).asc_nulls_last(), *order], "_pos")
    first = pos.groupBy(key).agg(F.min("_pos").alias("_first"))
    prev = pos.select((F.col("_pos") + 1).alias("_pos"), F.col(key).alias("_prev_key"),
                      *[F.col(c).alias(prefix + c) for c in previous])
    out = pos.join(first, key).join(prev, "_pos", "left")
    same = F.col("_prev_key").eqNullSafe(F.col(key))
    return out.select(*df.columns, (F.col("_pos") - F.col("_first") + 1).alias(step_col),
                      *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in previous])
