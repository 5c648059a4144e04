"""Streaming jobs equal their batch computations, and resume after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from ledgerlens.operators.dedup import latest_per_key
from ledgerlens.operators.redaction import redact_columns
from ledgerlens.plans.common import ERROR_STATUSES
from ledgerlens.sources.tables import PAYMENT_EVENTS_SCHEMA
from ledgerlens.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_redact_equals_batch(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = jobs.stream_redact_payments_job(spark, root)
    events = spark.read.parquet(os.path.join(root, "payment_events.parquet"))
    want = redact_columns(events.select("event_id", "ingested_at", "memo", "error_message"),
                          ["memo", "error_message"])
    cols = ["event_id", "ingested_at", "memo", "error_message", "redaction_count", "redacted_types"]
    assert _rows(got.select(cols)) == _rows(want.select(cols))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_error_rate_monitor_equals_batch(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = jobs.stream_error_rate_monitor_job(spark, root)
    ev = spark.read.parquet(os.path.join(root, "payment_events.parquet")).dropDuplicates(["event_id"])
    ev = ev.filter(F.unix_micros("ingested_at") - F.unix_micros("ts") <= 4 * 86400 * 1_000_000)
    want = (ev.groupBy(F.window("ts", "5 minutes").start.alias("window_start"), "payment_type")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(F.col("status").isin(*ERROR_STATUSES)).alias("errors"))
              .withColumn("error_rate_pct", F.lit(100.0) * F.col("errors") / F.col("events"))
              .withColumn("alert", (F.col("error_rate_pct") > 20) & (F.col("events") >= 20)))
    cols = ["window_start", "payment_type", "events", "errors", "error_rate_pct", "alert"]
    assert got.count() == got.dropDuplicates(["window_start", "payment_type"]).count()
    assert _rows(got.select(cols)) == _rows(want.select(cols))


def _state_batch(events):
    latest = latest_per_key(events, "tx_id", ("ts", "event_id"))
    agg = events.groupBy("tx_id").agg(F.min("ts").alias("first_seen"),
                                      F.count_distinct("event_id").alias("n_events"))
    return latest.join(agg, "tx_id").select("tx_id", *jobs.STATE_COLUMNS, "first_seen", "n_events")


def test_payment_state_resumes_after_stop(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "payment_events.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    # Two arrivals split by ingestion time; the second repeats a few rows
    # of the first, as a redelivery would.
    cut = events.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    first = events.filter(F.col("ingested_at") < cut)
    second = events.filter(F.col("ingested_at") >= cut).unionByName(first.limit(50))
    first.write.parquet(os.path.join(landing, "part-1"))
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    src = os.path.join(landing, "*")
    jobs.run_payment_state(spark, src, table, ck)
    second.write.parquet(os.path.join(landing, "part-2"))
    jobs.run_payment_state(spark, src, table, ck)
    got = jobs.read_payment_state(spark, table)
    assert _rows(got) == _rows(_state_batch(events))
    # A rerun with no new files leaves the table as it is.
    jobs.run_payment_state(spark, src, table, ck)
    assert _rows(jobs.read_payment_state(spark, table)) == _rows(got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_job_equals_batch(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = jobs.upsert_payment_state_job(spark, root)
    events = spark.read.parquet(os.path.join(root, "payment_events.parquet"))
    assert _rows(got) == _rows(_state_batch(events))


def _event(number: int, ts: dt.datetime, after: dt.timedelta = dt.timedelta(minutes=1), status: str = "failed") -> tuple:
    return number, ts, ts + after, "CARD", status


def _table(spark, root: str, name: str, rows: list[tuple]) -> None:
    """One more file of made-up payment events."""
    schema = "event_id long, ts timestamp, ingested_at timestamp, payment_type string, status string"
    events = spark.createDataFrame(rows, schema)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in PAYMENT_EVENTS_SCHEMA if f.name not in events.columns]
    pq.write_table(events.select("*", *missing).select(PAYMENT_EVENTS_SCHEMA.names).toArrow(), os.path.join(root, "payment_events.parquet", name))


def test_late_events_count_and_final_windows_are_emitted_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "payment_events.parquet"))
    start = dt.datetime(2026, 9, 1, 12, 0)
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    files = [[_event(1, start), _event(2, start + 6 * hour)],
             [_event(3, start + hour / 2, 5.5 * hour), _event(2, start + 6 * hour)],  # late, and repeated
             [_event(4, start + 9 * day), _event(5, start + hour, 5 * day)],          # too late to count
             [_event(6, start + 9 * day + dt.timedelta(minutes=2), status="settled")]]
    emitted = 0
    for k, rows in enumerate(files):
        _table(spark, root, f"part-{k}.parquet", rows)
        got = jobs.stream_error_rate_monitor_job(spark, root).collect()
        events = spark.read.parquet(os.path.join(root, "payment_events.parquet"))
        want = jobs.error_windows(events.dropDuplicates(["event_id"])).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))
        work = jobs._work(spark, root, "error_rate_monitor")
        final = spark.read.parquet(os.path.join(work, "sink")).count()
        assert final >= emitted
        emitted = final
    assert emitted == 3


def test_a_file_rewritten_in_place_is_read_again(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "payment_events.parquet"))
    start = dt.datetime(2026, 9, 1)
    for n in (2, 5):
        _table(spark, root, "part-0.parquet", [_event(k, start) for k in range(n)])
        assert jobs.stream_redact_payments_job(spark, root).count() == n
        assert jobs.stream_redact_payments_job(spark, root).count() == n
