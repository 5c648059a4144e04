"""Validated ingest of raw payment status events into a date-partitioned
events table.

Rows are read with the declared schema, checked, and bad rows are written
to a quarantine folder with the reason.  Good rows are de-duplicated on
``event_id`` and appended to the table partitioned by ``event_date`` (the
UTC date of ``ts``, so late rows land in their event's partition).

Re-running on the same input leaves the same table: only events whose id
is not yet in the table are appended.  That check joins on
``(event_date, event_id)``, so Spark prunes the existing table to the dates
present in the batch.  A failed run leaves no committed files behind (the
file commit protocol publishes a write only when the whole job succeeds),
so it can simply be run again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.session import read_existing, shared_path, source_tag
from ledgerlens.sources.tables import PAYMENT_EVENTS_SCHEMA, table_path

# Statuses and rails an event may carry.
VALID_STATUSES = ("initiated", "pending", "processing", "accepted", "completed", "settled", "failed",
                  "rejected", "cancelled", "reversed", "returned", "error")
VALID_PAYMENT_TYPES = ("SWIFT", "SEPA", "CARD", "INTERNAL")
REQUIRED_COLUMNS = ("event_id", "tx_id", "ts", "status")


def rejection_reason(required=REQUIRED_COLUMNS) -> Column:
    """The first rule a row breaks, or NULL for a good row."""
    reason = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"missing_{c}") for c in required]
    checks += [
        (~F.col("status").isin(*VALID_STATUSES), "invalid_status"),
        (F.col("payment_type").isNull() | ~F.col("payment_type").isin(*VALID_PAYMENT_TYPES),
         "invalid_payment_type"),
        (F.col("amount") < 0, "negative_amount"),
    ]
    for cond, name in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def validate_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with ``reason``)."""
    checked = raw.withColumn("_reason", rejection_reason())
    good = checked.filter(F.col("_reason").isNull()).drop("_reason")
    bad = checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def _existing(spark: SparkSession, path: str, schema) -> DataFrame:
    found = read_existing(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def ingest_payment_events(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Ingest raw events from ``source`` into ``table`` and ``quarantine``;
    returns the table as it stands afterwards."""
    raw = spark.read.schema(PAYMENT_EVENTS_SCHEMA).parquet(source)
    good, bad = validate_events(raw)
    events = good.dropDuplicates(["event_id"]).withColumn("event_date", utc_date("ts"))
    table_schema = events.schema
    # Only the dates of this batch are read from the table.
    dates = [r[0] for r in events.select("event_date").distinct().collect()]
    current = _existing(spark, table, table_schema).filter(F.col("event_date").isin(dates)).select("event_date", "event_id")
    new = events.join(current, ["event_date", "event_id"], "left_anti")
    (new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(table))

    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in bad.columns])), 256)
    bad = bad.withColumn("row_sha256", fingerprint)
    seen_bad = _existing(spark, quarantine, bad.schema).select("row_sha256")
    bad.join(seen_bad, "row_sha256", "left_anti").write.mode("append").parquet(quarantine)
    return spark.read.schema(table_schema).parquet(table)


def ingest_payment_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest this input's payment events into its shared events table."""
    base = shared_path(spark, "tables", source_tag(root))
    return ingest_payment_events(spark, table_path(root, "payment_events"),
                                 posixpath.join(base, "payment_events"),
                                 posixpath.join(base, "payment_events_quarantine"))

