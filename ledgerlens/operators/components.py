"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import fresh_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    path = fresh_path(df.sparkSession, "groups", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, group), the smallest node that links lead to.

    Every node takes the smallest label among its neighbours, then the label of
    the node that it names, which halves the way left to go.  A node that links
    to itself alone is its own group."""
    both = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("group")), "labels")
    while True:
        around = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("least")))
        named = labels.select(F.col("node").alias("named"), F.col("group").alias("onward"))
        found = saved(labels.join(around, F.col("node") == F.col("a")).join(named, F.col("group") == F.col("named"))
                            .select("node", F.least("group", "least", "onward").alias("group"), F.col("group").alias("before")), "labels")
        labels = found.select("node", "group")
        if found.filter("group != before").isEmpty():
            return labels
