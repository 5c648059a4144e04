"""Summary tables that stay current without rescanning raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.rollup import added_up, apply_batch, daily_parts, landed, read_rollup, with_times
from ledgerlens.session import fresh_path
from ledgerlens.sources.tables import read_table


def maintain_payment_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly payment summary, built by applying the events of each arrival day
    as a batch of its own, oldest first; returns the table after the last one."""
    store, table = fresh_path(spark, "rollup", "parts"), fresh_path(spark, "rollup", "hourly")
    # Late events make most hours change on several days.  What a day adds is summed up
    # once, so that later batches read a few rows per hour and not its events again.
    parts = daily_parts(landed(read_table(spark, root, "payment_events")))
    parts.repartition("arrived").write.partitionBy("arrived").parquet(store)
    parts = spark.read.schema(parts.schema).parquet(store)
    # Per arrival day, the hours it touches and the first day that brought events of
    # them: earlier files needn't be read.  Both grow with the calendar, not the events.
    pairs = parts.select("arrived", "hour").distinct()
    first = pairs.groupBy("hour").agg(F.min("arrived").alias("first"))
    days = (pairs.join(first, "hour").groupBy("arrived").agg(F.min("first").alias("first"), F.collect_list("hour").alias("hours"))
                 .orderBy("arrived").collect())
    for day in days:
        apply_batch(parts.filter(F.col("arrived").between(F.lit(day["first"]), F.lit(day["arrived"]))), day["hours"], table, added_up)
    return read_rollup(spark, table) if days else with_times(added_up(parts))


MAINTAIN_PAYMENT_ROLLUP_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, payment_type, currency, count(DISTINCT event_id) AS events,
       count(DISTINCT tx_id) AS payments, count(DISTINCT event_id) FILTER (WHERE status IN ('failed', 'rejected')) AS failed,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN ('completed', 'settled')), 0) AS DECIMAL(28,2)) AS completed_amount,
       max(ingested_at) AS last_arrival
FROM (SELECT DISTINCT ON (event_id) * FROM payment_events) GROUP BY ALL
"""
