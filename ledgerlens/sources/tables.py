"""Readers for the banking tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a root folder.
Readers are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The tables of the banking telemetry domain.
TABLE_NAMES = (
    "payment_events", "accounts", "watchlist", "audit_log", "app_logs", "spans",
    "alert_rules", "alert_events", "index_catalog", "shard_states", "tool_calls",
    "onboarding_events",
)

# Declared schema of raw payment status events.
PAYMENT_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("tx_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("sender_country", T.StringType()),
    T.StructField("receiver_country", T.StringType()),
    T.StructField("iban", T.StringType()),
    T.StructField("swift_code", T.StringType()),
    T.StructField("mandate_id", T.StringType()),
    T.StructField("sepa_type", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("merchant_category_code", T.StringType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("initiated_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("processing_time_ms", T.LongType()),
    T.StructField("settled_at", T.TimestampType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("memo", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the files are read with that declared
    schema instead of the footer's."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def payment_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_events")
