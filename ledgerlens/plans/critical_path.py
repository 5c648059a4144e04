"""What makes requests slow: the longest path through each request's trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.trees import climb, with_ancestors
from ledgerlens.sources.tables import read_table

# Durations are added up as whole numbers of this part of a millisecond, so
# that equal paths are equal in whatever order their spans are added.
PART = 1_000_000_000


def critical_spans(spans: DataFrame) -> DataFrame:
    """The spans (trace_id, span_id) on the critical path of each trace: from a
    root, child by child, to a span without children, with the greatest total
    duration.  Among equal paths the one with the lesser span id counts, where
    they first differ."""
    duration = F.when(F.isnan("duration_ms") | (F.col("duration_ms") < 0), 0.0).otherwise(F.col("duration_ms"))
    rows = spans.select(F.struct("trace_id", "span_id").alias("node"), F.struct("trace_id", "parent_span_id").alias("above"),
                        F.round(duration * PART).cast("bigint").alias("weight"))
    # A parent that isn't in the trace makes a span a root.
    nodes = rows.join(rows.select(F.col("node").alias("above"), F.col("node").alias("parent")), "above", "left").select("node", "parent", "weight")
    largest = spans.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 0
    totals, jumps = climb(nodes, largest)
    if not jumps:
        return spans.select("trace_id", "span_id")
    leaves = totals.join(jumps[0].select(F.col("up").alias("node")), "node", "left_anti").withColumn("trace_id", F.col("node.trace_id"))
    longest = leaves.groupBy("trace_id").agg(F.max("total").alias("total"))
    paths = with_ancestors(leaves.join(longest, ["trace_id", "total"]).select("node"), jumps)
    # Of several equally long paths, follow the least span id from the root down.
    rooted = paths.join(nodes.select("node", "parent"), "node")
    first = F.min("node").over(Window.partitionBy(F.col("node.trace_id"), "parent"))
    detours, _ = climb(rooted.select("node", "parent", (F.col("node") != first).cast("bigint").alias("weight")), largest)
    return detours.filter("total = 0").select("node.*")


def request_critical_path(spans: DataFrame) -> DataFrame:
    """Per operation on critical paths: how many it is on, its time on them and
    its share of the time of all, longest first."""
    duration = F.when(F.isnan("duration_ms") | (F.col("duration_ms") < 0), 0.0).otherwise(F.col("duration_ms"))
    found = (spans.join(critical_spans(spans), ["trace_id", "span_id"]).groupBy("service", "operation", "trace_id").agg(F.sum(duration).alias("ms"))
                  .groupBy("service", "operation").agg(F.count(F.lit(1)).alias("traces"), F.sum("ms").alias("path_ms")))
    # One row per operation from here on.
    share = F.try_divide(100 * F.col("path_ms"), F.sum("path_ms").over(Window.partitionBy()))
    order = Window.orderBy(F.desc("path_ms"), "service", "operation")
    return found.select("service", "operation", "traces", "path_ms", share.alias("share_pct"), F.row_number().over(order).cast("int").alias("rank"))


def request_critical_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Operations on the longest path through each request, with their share of the time."""
    return request_critical_path(read_table(spark, root, "spans"))
