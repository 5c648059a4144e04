"""Sums along the paths of trees that are held as (node, parent) rows.

Each round doubles the distance that a node looks up: after a few rounds every
node has seen its root, however deep the tree and however large.  No tree is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import fresh_path


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_path(df.sparkSession, "trees")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def climb(nodes: DataFrame, largest: int) -> tuple[DataFrame, list[DataFrame]]:
    """``nodes`` (node, parent, weight) to (node, total), the weights from the
    node up to its root added up, and the tables (node, up) of the ancestors 1,
    2, 4 ... levels above.

    A parent of null marks a root.  ``largest`` is the number of nodes of the
    largest tree or more.  Nodes that no root leads to are left out."""
    state, jumps = nodes.select("node", F.col("parent").alias("up"), F.col("weight").alias("total")), []
    for _ in range(largest.bit_length()):
        state = _stored(state)
        jumps.append(state.select("node", "up").filter("up IS NOT NULL"))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        state = state.join(above, "up", "left").select("node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0))).alias("total"))
    return _stored(state.filter("up IS NULL").select("node", "total")), jumps


def with_ancestors(nodes: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``nodes`` (node) and all nodes above them."""
    for jump in reversed(jumps):
        nodes = _stored(nodes.unionByName(nodes.join(jump, "node").select(F.col("up").alias("node"))).distinct())
    return nodes
