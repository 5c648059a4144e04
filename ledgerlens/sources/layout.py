"""Multi-table scans and date-partitioned layouts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.glob import match_names
from ledgerlens.functions.time import utc_date
from ledgerlens.session import fresh_path, source_tag
from ledgerlens.sources.tables import TABLE_NAMES, read_table


def scan_index_pattern(tables: Mapping[str, DataFrame], pattern: str, tag: str = "_index") -> DataFrame:
    """All tables whose names match ``pattern`` (a comma list of ``*``/``?``
    globs), as one table: columns matched by name, missing ones NULL, each
    row tagged with its table's name.  Name matching looks at table names
    only, never at data."""
    names = match_names(list(tables), pattern)
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    out = None
    for name in names:
        part = tables[name].withColumn(tag, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def scan_index_pattern_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit events and log lines read as one table through the pattern
    ``*_log*`` over all tables, with a shared id column."""
    tables = {name: read_table(spark, root, name) for name in TABLE_NAMES}
    ids = {"audit_log": "audit_id", "app_logs": "log_id"}
    tables = {n: (df.withColumnRenamed(ids[n], "id") if n in ids else df) for n, df in tables.items()}
    both = scan_index_pattern(tables, "*_log*")
    return both.select("_index", "id", "ts", "request_id", "user_id", "action", "service", "level")


def write_date_partitioned(df: DataFrame, path: str, ts_col: str = "ts", date_col: str = "event_date",
                           mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by the UTC date of ``ts_col``.  Rows are
    clustered by date first so each task writes few files per date; a large
    date is split among tasks."""
    (df.withColumn(date_col, utc_date(ts_col))
       .hint("rebalance", date_col)
       .write.mode(mode).partitionBy(date_col).parquet(path))


def read_date_range(spark: SparkSession, path: str, start: dt.date, end: dt.date,
                    date_col: str = "event_date") -> DataFrame:
    """Only the partitions from ``start`` to ``end`` inclusive; the range is
    a partition filter, so other dates are never listed or read."""
    return (spark.read.parquet(path)
                 .filter((F.col(date_col) >= F.lit(start)) & (F.col(date_col) <= F.lit(end))))


def date_slice_counts(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Per date: all rows, distinct events and distinct failed events."""
    return df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct(F.when(F.col("status") == "failed", F.col("event_id"))).alias("failed"))


def date_layout(spark: SparkSession, root: str, name: str = "payment_events") -> str:
    """A date-partitioned layout of a table of ``root`` as it stands now, in
    the shared folder."""
    path = fresh_path(spark, "layouts", source_tag(root), name)
    write_date_partitioned(read_table(spark, root, name), path)
    return path


def scan_date_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Lay payment events out by date in the shared folder,
    then read back only 2026-11-24 to 2026-11-30."""
    path = date_layout(spark, root)
    part = read_date_range(spark, path, dt.date(2026, 11, 24), dt.date(2026, 11, 30))
    return date_slice_counts(part)


SCAN_DATE_PARTITIONS_SQL = """
SELECT CAST(to_timestamp(floor(epoch(ts) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS rows, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT event_id) FILTER (WHERE status = 'failed') AS failed
FROM payment_events
WHERE ts >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY 1
"""

SCAN_INDEX_PATTERN_SQL = """
SELECT 'audit_log' AS _index, audit_id AS id, ts, request_id, user_id, action,
       NULL::VARCHAR AS service, NULL::VARCHAR AS level FROM audit_log
UNION ALL
SELECT 'app_logs', log_id, ts, request_id, NULL::BIGINT, NULL::VARCHAR, service, level FROM app_logs
"""
