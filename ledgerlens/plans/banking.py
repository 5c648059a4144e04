"""Payment and audit reports: failures, volumes, error rates, access trails.

Each report has an operator taking DataFrames and parameters, and a job
taking ``(spark, root)`` that reads the tables under ``root`` and applies the
operator with the standard parameters.  ``*_SQL`` constants restate a job's
result in plain SQL over the same tables, used to test the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import MICROS, hour_start, shift, ts_lit
from ledgerlens.operators.aggs import bucket_spine
from ledgerlens.operators.dedup import distinct_events, latest_payments
from ledgerlens.operators.search import top_k, with_position
from ledgerlens.plans.common import (ERROR_STATUSES, FAILURE_STATUSES, NOW)
from ledgerlens.sources.tables import read_table

HOUR = MICROS["h"]


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(F.lit(100.0) * num, den)


# --- failed payments on one rail -------------------------------------------------

def failed_by_payment_type(events: DataFrame, payment_type: str = "SWIFT",
                           now: dt.datetime = NOW, hours: int = 24) -> DataFrame:
    """Failed events on one rail in the last ``hours`` hours, uncapped."""
    since = shift(now, -hours, "h")
    rows = events.filter((F.col("status") == "failed") & (F.col("payment_type") == payment_type)
                         & (F.col("ts") >= ts_lit(since)))
    return distinct_events(rows, ["event_id", "tx_id", "ts", "amount", "currency", "error_code"])


def failed_by_payment_type_job(spark: SparkSession, root: str) -> DataFrame:
    return failed_by_payment_type(read_table(spark, root, "payment_events"))


FAILED_BY_PAYMENT_TYPE_SQL = """
SELECT DISTINCT event_id, tx_id, ts, amount, currency, error_code FROM payment_events
WHERE status = 'failed' AND payment_type = 'SWIFT'
  AND ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR
"""


# --- high-value payments ---------------------------------------------------------

def high_value_transactions(events: DataFrame, threshold: str = "100000.00",
                            now: dt.datetime = NOW, days: int = 7) -> DataFrame:
    """Payments whose latest event is at least ``threshold`` in the last
    ``days`` days, largest first, all of them ranked.  Their number grows
    with the data, so the ranking is numbered in parallel rather than in one
    task."""
    pays = latest_payments(events, ts_lit(shift(now, -days, "d")),
                           ["amount", "currency", "payment_type", "status"])
    big = pays.filter(F.col("amount") >= F.lit(threshold).cast("decimal(18,2)"))
    ranked = with_position(big, [F.col("amount").desc(), F.col("tx_id").asc()], "rank")
    return ranked.select(F.col("rank").cast("int"), "tx_id", "amount", "currency",
                         "payment_type", "status", "ts")


def high_value_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return high_value_transactions(read_table(spark, root, "payment_events"))


HIGH_VALUE_TRANSACTIONS_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, tx_id) AS INTEGER) AS rank,
       tx_id, amount, currency, payment_type, status, ts
FROM p WHERE amount >= 100000.00 AND ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
"""


# --- one account's payments ------------------------------------------------------

def account_activity(events: DataFrame, account_id: int, now: dt.datetime = NOW,
                     days: int = 30) -> DataFrame:
    """Payments of one account, as sender or receiver, in the last ``days``.

    Only payments with some event naming the account can qualify, so those
    ids are found first and the per-payment selection runs on them alone;
    the semi join lets adaptive execution broadcast the id set when it turns
    out small.  The role is judged on the latest event.
    """
    acct = F.lit(account_id).cast("bigint")
    recent = events.filter(F.col("ts") >= ts_lit(shift(now, -days, "d")))
    mentions = recent.filter((F.col("sender_id") == acct) | (F.col("receiver_id") == acct))
    candidates = recent.join(mentions.select("tx_id"), "tx_id", "left_semi")
    pays = latest_payments(candidates, None, ["amount", "currency", "status", "sender_id",
                                              "receiver_id"])
    is_sender = F.coalesce(F.col("sender_id") == acct, F.lit(False))
    is_receiver = F.coalesce(F.col("receiver_id") == acct, F.lit(False))
    role = (F.when(is_sender & is_receiver, "both").when(is_sender, "sender")
             .when(is_receiver, "receiver"))
    counterparty = (F.when(is_sender & is_receiver, acct).when(is_sender, F.col("receiver_id"))
                     .otherwise(F.col("sender_id")))
    return (pays.filter(is_sender | is_receiver)
                .select("tx_id", "ts", role.alias("role"), "amount", "currency", "status",
                        counterparty.alias("counterparty_id")))


ACCOUNT_ACTIVITY_ID = 2000000000000001


def account_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return account_activity(read_table(spark, root, "payment_events"), ACCOUNT_ACTIVITY_ID)


ACCOUNT_ACTIVITY_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1)
SELECT tx_id, ts,
  CASE WHEN sender_id = 2000000000000001 AND receiver_id = 2000000000000001 THEN 'both'
       WHEN sender_id = 2000000000000001 THEN 'sender' ELSE 'receiver' END AS role,
  amount, currency, status,
  CASE WHEN sender_id = 2000000000000001 AND receiver_id = 2000000000000001 THEN sender_id
       WHEN sender_id = 2000000000000001 THEN receiver_id ELSE sender_id END AS counterparty_id
FROM p
WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
  AND (sender_id = 2000000000000001 OR receiver_id = 2000000000000001)
"""


# --- volume per currency ---------------------------------------------------------

def volume_by_currency(events: DataFrame, now: dt.datetime = NOW, hours: int = 24,
                       size: int = 20) -> DataFrame:
    """Count, total and mean amount per currency (never pooled across
    currencies) for payments whose latest event is in the window."""
    pays = latest_payments(events, ts_lit(shift(now, -hours, "h")), ["amount", "currency"])
    per = (pays.filter(F.col("currency").isNotNull()).groupBy("currency")
               .agg(F.count(F.lit(1)).alias("payments"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
                    F.avg("amount").cast("double").alias("avg_amount")))
    return top_k(per, [F.col("payments").desc(), F.col("currency").asc()], size, None)


def volume_by_currency_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_currency(read_table(spark, root, "payment_events"))


VOLUME_BY_CURRENCY_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1)
SELECT currency, count(*) AS payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       avg(CAST(amount AS DOUBLE)) AS avg_amount
FROM p WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR AND currency IS NOT NULL
GROUP BY currency ORDER BY payments DESC, currency LIMIT 20
"""


# --- failure rate per rail -------------------------------------------------------

def failure_rate_by_payment_type(events: DataFrame, since: Column | None = None) -> DataFrame:
    """Share of payments whose latest status is failed or rejected, per rail."""
    pays = latest_payments(events, since, ["payment_type", "status"])
    return (pays.groupBy("payment_type")
                .agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("status").isin(*FAILURE_STATUSES)).alias("failures"))
                .withColumn("failure_pct", _pct(F.col("failures"), F.col("total"))))


def failure_rate_by_payment_type_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_rate_by_payment_type(read_table(spark, root, "payment_events"))


FAILURE_RATE_BY_PAYMENT_TYPE_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1)
SELECT payment_type, count(*) AS total,
       count(*) FILTER (WHERE status IN ('failed', 'rejected')) AS failures,
       100.0 * count(*) FILTER (WHERE status IN ('failed', 'rejected')) / count(*) AS failure_pct
FROM p GROUP BY payment_type
"""


# --- commonest error codes with samples ------------------------------------------

def top_error_codes(events: DataFrame, size: int = 10, samples: int = 3) -> DataFrame:
    """The ``size`` commonest codes among failed payments, each with up to
    ``samples`` recent example messages.  Samples are taken with a per-code
    row limit that Spark applies before the shuffle, so a dominant code
    ships only a few rows per partition."""
    pays = latest_payments(events, None, ["status", "error_code", "error_message"])
    failures = pays.filter(F.col("status").isin(*FAILURE_STATUSES) & F.col("error_code").isNotNull())
    counts = failures.groupBy("error_code").agg(F.count(F.lit(1)).alias("failures"))
    order = [F.col("failures").desc(), F.col("error_code").asc()]
    top = top_k(counts, order, size, "code_rank")
    w = Window.partitionBy("error_code").orderBy(F.col("ts").desc(), F.col("tx_id").asc())
    sampled = (failures.join(F.broadcast(top.select("error_code")), "error_code", "left_semi")
                       .withColumn("sample_rank", F.row_number().over(w))
                       .filter(F.col("sample_rank") <= samples))
    return (sampled.join(F.broadcast(top), "error_code")
                   .select("error_code", F.col("code_rank").cast("int"), "failures",
                           F.col("sample_rank").cast("int"), "tx_id", "error_message"))


def top_error_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return top_error_codes(read_table(spark, root, "payment_events"))


TOP_ERROR_CODES_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
f AS (SELECT * FROM p WHERE status IN ('failed', 'rejected') AND error_code IS NOT NULL),
c AS (SELECT error_code, count(*) AS failures FROM f GROUP BY error_code),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY failures DESC, error_code) AS INTEGER) AS code_rank
      FROM c ORDER BY failures DESC, error_code LIMIT 10),
s AS (SELECT error_code, tx_id, error_message,
        CAST(row_number() OVER (PARTITION BY error_code ORDER BY ts DESC, tx_id) AS INTEGER) AS sample_rank
      FROM f)
SELECT t.error_code, code_rank, failures, sample_rank, tx_id, error_message
FROM t JOIN s USING (error_code) WHERE sample_rank <= 3
"""


# --- hourly volume per currency ---------------------------------------------------

def hourly_volume(events: DataFrame, now: dt.datetime = NOW, hours: int = 24) -> DataFrame:
    """Payments and amount per currency and hour, empty hours as 0.  The
    hour spine runs from the window's first hour to the hour of the latest
    kept payment (at least the hour before ``now``)."""
    start = shift(now, -hours, "h")
    pays = latest_payments(events, ts_lit(start), ["amount", "currency"])
    pays = pays.withColumn("hour_start", hour_start("ts"))
    last_hour = pays.select(F.max("hour_start")).scalar()
    floor_hi = ts_lit(shift(now, -1, "h"))
    per = (pays.filter(F.col("currency").isNotNull())
               .groupBy("hour_start", "currency")
               .agg(F.count(F.lit(1)).alias("payments"),
                    F.coalesce(F.sum("amount"), F.lit(0)).alias("total_amount")))
    currencies = (pays.filter(F.col("currency").isNotNull()).select("currency").distinct()
                      .withColumn("_lo", ts_lit(start))
                      .withColumn("_hi", F.greatest(last_hour, floor_hi)))
    spine = bucket_spine(currencies, "_lo", "_hi", HOUR, "hour_start")
    return (spine.join(per, ["hour_start", "currency"], "left")
                 .select("hour_start", "currency",
                         F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                         F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)").alias("total_amount")))


def hourly_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_volume(read_table(spark, root, "payment_events"))


HOURLY_VOLUME_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
k AS (SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start FROM p
      WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR),
hi AS (SELECT greatest(max(hour_start), TIMESTAMPTZ '2026-11-30 23:00:00+00') AS h FROM k),
hrs AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-30 00:00:00+00', (SELECT h FROM hi),
                                      INTERVAL 1 HOUR)) AS hour_start),
cur AS (SELECT DISTINCT currency FROM k WHERE currency IS NOT NULL),
agg AS (SELECT hour_start, currency, count(*) AS n, sum(amount) AS amt FROM k
        WHERE currency IS NOT NULL GROUP BY ALL)
SELECT hrs.hour_start, cur.currency, coalesce(n, 0) AS payments,
       CAST(coalesce(amt, 0) AS DECIMAL(28,2)) AS total_amount
FROM hrs CROSS JOIN cur LEFT JOIN agg ON agg.hour_start = hrs.hour_start AND agg.currency = cur.currency
"""


# --- hourly error share ----------------------------------------------------------

def error_rate_over_time(events: DataFrame, width_micros: int = HOUR) -> DataFrame:
    """Share of payments ending failed, rejected or error per epoch-aligned
    bucket of their latest event, every bucket from first to last."""
    pays = latest_payments(events, None, ["status"]).withColumn(
        "hour_start", F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(width_micros))))
    per = pays.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status").isin(*ERROR_STATUSES)).alias("errors"))
    bounds = per.agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    spine = bucket_spine(bounds, "_lo", "_hi", width_micros, "hour_start")
    out = spine.join(per, "hour_start", "left").select(
        "hour_start", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"))
    return out.withColumn("error_pct", _pct(F.col("errors"), F.col("total")))


def error_rate_over_time_job(spark: SparkSession, root: str) -> DataFrame:
    return error_rate_over_time(read_table(spark, root, "payment_events"))


ERROR_RATE_OVER_TIME_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
k AS (SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start FROM p),
hrs AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM k),
agg AS (SELECT hour_start, count(*) AS total,
               count(*) FILTER (WHERE status IN ('failed','rejected','error')) AS errors
        FROM k GROUP BY hour_start)
SELECT hrs.hour_start, coalesce(total, 0) AS total, coalesce(errors, 0) AS errors,
       CASE WHEN coalesce(total, 0) = 0 THEN NULL ELSE 100.0 * errors / total END AS error_pct
FROM hrs LEFT JOIN agg USING (hour_start)
"""


# --- audit trail of one user -------------------------------------------------------

def user_access_trail(audit: DataFrame, user_id: int, now: dt.datetime = NOW, days: int = 90,
                      size: int = 100) -> DataFrame:
    """One user's audit events in the window, oldest first, first ``size``."""
    rows = audit.filter((F.col("user_id") == F.lit(user_id).cast("bigint"))
                        & (F.col("ts") >= ts_lit(shift(now, -days, "d"))))
    order = [F.col("ts").asc(), F.col("audit_id").asc()]
    top = top_k(rows.select("audit_id", "ts", "action", "resource", "status"), order, size,
                "position")
    return top.select(F.col("position").cast("int"), "audit_id", "ts", "action", "resource",
                      "status")


USER_ACCESS_TRAIL_ID = 3000000000000001


def user_access_trail_job(spark: SparkSession, root: str) -> DataFrame:
    return user_access_trail(read_table(spark, root, "audit_log"), USER_ACCESS_TRAIL_ID)


USER_ACCESS_TRAIL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, audit_id) AS INTEGER) AS position,
       audit_id, ts, action, resource, status
FROM audit_log WHERE user_id = 3000000000000001
  AND ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 90 DAY
ORDER BY ts, audit_id LIMIT 100
"""


# --- busiest users -----------------------------------------------------------------

def unusual_access_volume(audit: DataFrame, now: dt.datetime = NOW, hours: int = 24,
                          size: int = 20) -> DataFrame:
    """Users with the most audit events in the window (by user id)."""
    counts = (audit.filter(F.col("ts") >= ts_lit(shift(now, -hours, "h")))
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("events")))
    top = top_k(counts, [F.col("events").desc(), F.col("user_id").asc()], size, "rank")
    return top.select("user_id", "events", F.col("rank").cast("int"))


def unusual_access_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return unusual_access_volume(read_table(spark, root, "audit_log"))


UNUSUAL_ACCESS_VOLUME_SQL = """
SELECT user_id, count(*) AS events,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank
FROM audit_log WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY user_id ORDER BY events DESC, user_id LIMIT 20
"""


# --- hours without audit events ------------------------------------------------------

def audit_trail_gaps(audit: DataFrame, spark: SparkSession, start: dt.datetime,
                     hours: int) -> DataFrame:
    """Every hour of ``[start, start + hours)`` without an audit event, with
    consecutive empty hours numbered as runs.  The spine has ``hours`` rows,
    known before the job runs; the run numbering works on it alone."""
    lo = ts_lit(start)
    seen = (audit.filter((F.col("ts") >= lo) & (F.col("ts") < ts_lit(shift(start, hours, "h"))))
                 .select(hour_start("ts").alias("hour_start")).distinct())
    spine = spark.range(hours).select(
        F.col("id").alias("idx"),
        F.timestamp_micros(F.unix_micros(lo) + F.col("id") * F.lit(HOUR)).alias("hour_start"))
    empty = spine.join(seen, "hour_start", "left_anti")
    grouped = empty.withColumn("_grp", F.col("idx") - F.row_number().over(Window.orderBy("idx")))
    return (grouped
            .withColumn("gap_run", F.dense_rank().over(Window.orderBy("_grp")).cast("int"))
            .withColumn("run_hours", F.count(F.lit(1)).over(Window.partitionBy("_grp")).cast("int"))
            .select("hour_start", "gap_run", "run_hours"))


def audit_trail_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_trail_gaps(read_table(spark, root, "audit_log"), spark,
                            shift(NOW, -30, "d"), 30 * 24)


AUDIT_TRAIL_GAPS_SQL = """
WITH hrs AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-01 00:00:00+00',
                                           TIMESTAMPTZ '2026-11-30 23:00:00+00', INTERVAL 1 HOUR)) AS hour_start),
seen AS (SELECT DISTINCT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start FROM audit_log),
e AS (SELECT hour_start, epoch(hour_start) / 3600 AS idx FROM hrs WHERE hour_start NOT IN (SELECT hour_start FROM seen)),
g AS (SELECT *, idx - row_number() OVER (ORDER BY idx) AS grp FROM e)
SELECT hour_start, CAST(dense_rank() OVER (ORDER BY grp) AS INTEGER) AS gap_run,
       CAST(count(*) OVER (PARTITION BY grp) AS INTEGER) AS run_hours
FROM g
"""
