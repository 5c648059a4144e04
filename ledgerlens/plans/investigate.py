"""Investigation jobs: where failures concentrate, how failures differ from
successes, latency and its regressions, money-laundering patterns, audit
completeness, erasure checks, retention, identifier quality, the onboarding
funnel, error-message shapes and alert quality."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.identifiers import bic_problem, iban_problem
from ledgerlens.functions.masks import EMAIL_RE, IBAN_RE
from ledgerlens.functions.time import MICROS, bucket_start, millis_between, shift, ts_lit, utc_date
from ledgerlens.operators.aggs import agg_percentiles
from ledgerlens.operators.dedup import latest_payments
from ledgerlens.plans.common import (ERROR_STATUSES, FAILURE_STATUSES, NOW, PAYMENT_TYPES,
                                     SUCCESS_STATUSES)
from ledgerlens.sources.tables import read_table


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(F.lit(100.0) * num, den)


# --- where failures concentrate --------------------------------------------------------

FAILURE_DIMENSIONS = ("status", "error_code", "payment_type", "currency", "corridor")


def failure_concentration(events: DataFrame, now: dt.datetime = NOW, hours: int = 24,
                          dims: Sequence[str] = FAILURE_DIMENSIONS) -> DataFrame:
    """Count and share of recent failed payments by each dimension
    separately; NULL is a value of its own.  Each failure is expanded into
    one row per dimension and counted in a single aggregation."""
    pays = latest_payments(events, ts_lit(shift(now, -hours, "h")),
                           ["status", "error_code", "payment_type", "currency",
                            "sender_country", "receiver_country"])
    fails = pays.filter(F.col("status").isin(*FAILURE_STATUSES)).withColumn(
        "corridor", F.concat(F.col("sender_country"), F.lit("->"), F.col("receiver_country")))
    total = fails.select(F.count(F.lit(1))).scalar()
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dims])
    counts = (fails.select(F.inline(pairs)).groupBy("dimension", "value")
                   .agg(F.count(F.lit(1)).alias("failures")))
    return counts.withColumn("share_pct", _pct(F.col("failures"), total))


def failure_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_concentration(read_table(spark, root, "payment_events"))


FAILURE_CONCENTRATION_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
f AS (SELECT *, sender_country || '->' || receiver_country AS corridor FROM p
      WHERE status IN ('failed', 'rejected') AND ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR),
u AS (SELECT 'status' AS dimension, status AS value FROM f
      UNION ALL SELECT 'error_code', error_code FROM f
      UNION ALL SELECT 'payment_type', payment_type FROM f
      UNION ALL SELECT 'currency', currency FROM f
      UNION ALL SELECT 'corridor', corridor FROM f)
SELECT dimension, value, count(*) AS failures, 100.0 * count(*) / (SELECT count(*) FROM f) AS share_pct
FROM u GROUP BY dimension, value
"""


# --- failures against successes -----------------------------------------------------------

def failure_vs_success(events: DataFrame) -> DataFrame:
    """Per outcome (failure or success), one row per metric: payment count,
    mean time from initiation to the final event, rail mix and how often
    optional fields are present."""
    pays = latest_payments(events, None, ["status", "initiated_at", "payment_type", "memo",
                                          "iban", "receiver_id"])
    outcome = (F.when(F.col("status").isin(*ERROR_STATUSES), "failure")
                .when(F.col("status").isin(*SUCCESS_STATUSES), "success"))
    n = F.count(F.lit(1))
    metrics = {
        "payments": n.cast("double"),
        "avg_final_ms": F.avg(millis_between(F.col("ts"), F.col("initiated_at"))),
        **{f"share_{t}": _pct(F.count_if(F.col("payment_type") == t), n) for t in PAYMENT_TYPES},
        "present_memo": _pct(F.count(F.col("memo")), n),
        "present_iban": _pct(F.count(F.col("iban")), n),
        "present_receiver_id": _pct(F.count(F.col("receiver_id")), n),
    }
    wide = (pays.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull())
                .groupBy("outcome").agg(*[m.cast("double").alias(k) for k, m in metrics.items()]))
    return wide.unpivot("outcome", list(metrics), "metric", "value")


def failure_vs_success_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_vs_success(read_table(spark, root, "payment_events"))


FAILURE_VS_SUCCESS_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
o AS (SELECT *, CASE WHEN status IN ('failed','rejected','error') THEN 'failure'
                     WHEN status IN ('completed','settled') THEN 'success' END AS outcome FROM p),
w AS (SELECT outcome, count(*)::DOUBLE AS payments,
        avg((epoch_us(ts) - epoch_us(initiated_at)) / 1000.0) AS avg_final_ms,
        100.0 * count(*) FILTER (WHERE payment_type = 'SWIFT') / count(*) AS share_SWIFT,
        100.0 * count(*) FILTER (WHERE payment_type = 'SEPA') / count(*) AS share_SEPA,
        100.0 * count(*) FILTER (WHERE payment_type = 'CARD') / count(*) AS share_CARD,
        100.0 * count(*) FILTER (WHERE payment_type = 'INTERNAL') / count(*) AS share_INTERNAL,
        100.0 * count(memo) / count(*) AS present_memo,
        100.0 * count(iban) / count(*) AS present_iban,
        100.0 * count(receiver_id) / count(*) AS present_receiver_id
      FROM o WHERE outcome IS NOT NULL GROUP BY outcome)
SELECT outcome, metric, value FROM w UNPIVOT (value FOR metric IN (payments, avg_final_ms, share_SWIFT, share_SEPA, share_CARD,
                              share_INTERNAL, present_memo, present_iban, present_receiver_id))
"""


# --- latency ------------------------------------------------------------------------------

def baseline_comparison(spans: DataFrame, now: dt.datetime = NOW, hours: int = 6) -> DataFrame:
    """Per service: spans, mean and p95 latency, spans per minute and error
    share in the current window against the window before it."""
    cur_lo = ts_lit(shift(now, -hours, "h"))
    base_lo = ts_lit(shift(now, -2 * hours, "h"))
    rows = spans.filter((F.col("start_ts") >= base_lo) & (F.col("start_ts") <= ts_lit(now)))
    period = F.when(F.col("start_ts") >= cur_lo, "current").otherwise("baseline")
    minutes = hours * 60.0
    return agg_percentiles(rows.withColumn("period", period), ["service", "period"], "duration_ms", {"p95_ms": 0.95}, {
        "spans": F.count(F.lit(1)),
        "avg_ms": F.avg("duration_ms"),
        "per_minute": F.count(F.lit(1)) / F.lit(minutes),
        "error_pct": _pct(F.count_if(F.col("outcome") == "failure"), F.count(F.lit(1)))}).select(
        "service", "period", "spans", "avg_ms", "p95_ms", "per_minute", "error_pct")


def baseline_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return baseline_comparison(read_table(spark, root, "spans"))


BASELINE_COMPARISON_SQL = """
SELECT service,
  CASE WHEN start_ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 6 HOUR THEN 'current' ELSE 'baseline' END AS period,
  count(*) AS spans, avg(duration_ms) AS avg_ms, quantile_cont(duration_ms, 0.95) AS p95_ms,
  count(*) / 360.0 AS per_minute,
  100.0 * count(*) FILTER (WHERE outcome = 'failure') / count(*) AS error_pct
FROM spans
WHERE start_ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 12 HOUR
  AND start_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY ALL
"""


def latency_profile(events: DataFrame) -> DataFrame:
    """Processing and settlement time of completed payments per rail: count,
    mean, median, p95, p99 (exact, interpolated) and maximum."""
    pays = latest_payments(events, None, ["status", "payment_type", "processing_time_ms",
                                          "completed_at", "settled_at"])
    done = pays.filter(F.col("status").isin(*SUCCESS_STATUSES))
    measures = F.array(
        F.struct(F.lit("processing").alias("measure"),
                 F.col("processing_time_ms").cast("double").alias("v")),
        F.struct(F.lit("settlement").alias("measure"),
                 millis_between(F.col("settled_at"), F.col("completed_at")).alias("v")))
    vals = done.select("payment_type", F.inline(measures)).filter(F.col("v").isNotNull())
    return agg_percentiles(vals, ["payment_type", "measure"], "v", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, {
        "payments": F.count(F.lit(1)), "avg_ms": F.avg("v"), "max_ms": F.max("v")}).select(
        "payment_type", "measure", "payments", "avg_ms", "p50_ms", "p95_ms", "p99_ms", "max_ms")


def latency_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return latency_profile(read_table(spark, root, "payment_events"))


LATENCY_PROFILE_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
d AS (SELECT * FROM p WHERE status IN ('completed', 'settled')),
v AS (SELECT payment_type, 'processing' AS measure, processing_time_ms::DOUBLE AS v FROM d
      UNION ALL
      SELECT payment_type, 'settlement', (epoch_us(settled_at) - epoch_us(completed_at)) / 1000.0 FROM d)
SELECT payment_type, measure, count(*) AS payments, avg(v) AS avg_ms,
       quantile_cont(v, 0.5) AS p50_ms, quantile_cont(v, 0.95) AS p95_ms,
       quantile_cont(v, 0.99) AS p99_ms, max(v) AS max_ms
FROM v WHERE v IS NOT NULL GROUP BY ALL
"""


# --- money-laundering patterns ----------------------------------------------------------------

def aml_frequency_outliers(events: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Sender-days whose payment count is unusual for that sender (daily
    z-score above the threshold).  Counts are combined map-side per sender
    and day, so a sender holding a large share of payments costs no more
    than its number of active days afterwards."""
    pays = latest_payments(events, None, ["sender_id"])
    daily = (pays.groupBy("sender_id", utc_date("ts").alias("day"))
                 .agg(F.count(F.lit(1)).alias("payments")))
    w = Window.partitionBy("sender_id")
    stats = (daily.withColumn("mean_daily", F.avg("payments").over(w))
                  .withColumn("std_daily", F.stddev_samp("payments").over(w))
                  .withColumn("_days", F.count(F.lit(1)).over(w)))
    scored = (stats.filter((F.col("_days") >= 2) & (F.col("std_daily") > 0))
                   .withColumn("z", (F.col("payments") - F.col("mean_daily")) / F.col("std_daily")))
    return scored.filter(F.col("z") > z_threshold).select(
        "sender_id", "day", "payments", "mean_daily", "std_daily", "z")


def aml_frequency_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return aml_frequency_outliers(read_table(spark, root, "payment_events"))


AML_FREQUENCY_OUTLIERS_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
d AS (SELECT sender_id, CAST(to_timestamp(floor(epoch(ts) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) AS payments FROM p GROUP BY ALL),
s AS (SELECT *, avg(payments) OVER w AS mean_daily, stddev_samp(payments) OVER w AS std_daily,
             count(*) OVER w AS days FROM d WINDOW w AS (PARTITION BY sender_id))
SELECT sender_id, day, payments, mean_daily, std_daily, (payments - mean_daily) / std_daily AS z
FROM s WHERE days >= 2 AND std_daily > 0 AND (payments - mean_daily) / std_daily > 3
"""


def aml_structuring(events: DataFrame, threshold: str = "10000.00", margin_pct: int = 10,
                    days: int = 7, min_count: int = 3) -> DataFrame:
    """Senders with repeated payments just under the reporting threshold:
    for each band payment, the sender's band payments in the preceding
    ``days`` (inclusive) are counted; senders whose largest count reaches
    ``min_count`` are reported.

    The sliding count is computed per sender *and* time bucket of width
    ``days``: every band payment is also copied into the next bucket as
    context, so each window is complete inside one bucket.  A sender with a
    very large share of payments is thereby split into one task per bucket
    instead of one task overall, at the cost of one extra copy of the (small)
    band set."""
    hi = F.lit(threshold).cast("decimal(18,2)")
    lo = (hi * F.lit(100 - margin_pct) / F.lit(100)).cast("decimal(18,2)")
    pays = latest_payments(events, None, ["sender_id", "amount"])
    band = (pays.filter((F.col("amount") >= lo) & (F.col("amount") < hi))
                .select("sender_id", "tx_id", "ts", F.unix_micros("ts").alias("_us")))
    width = days * MICROS["d"]
    bucket = F.floor(F.col("_us") / F.lit(width)).cast("bigint")
    copies = band.select("*", F.explode(F.array(
        F.struct(bucket.alias("_b"), F.lit(True).alias("_own")),
        F.struct((bucket + 1).alias("_b"), F.lit(False).alias("_own")))).alias("_c")) \
        .select("sender_id", "tx_id", "ts", "_us", "_c._b", "_c._own")
    w = Window.partitionBy("sender_id", "_b").orderBy("_us").rangeBetween(-width, 0)
    counted = (copies.withColumn("_in_window", F.count(F.lit(1)).over(w))
                     .filter(F.col("_own")))
    per_sender = counted.groupBy("sender_id").agg(
        F.max("_in_window").alias("max_in_window"),
        F.count(F.lit(1)).alias("band_payments"),
        F.min("ts").alias("first_ts"))
    return per_sender.filter(F.col("max_in_window") >= min_count)


def aml_structuring_job(spark: SparkSession, root: str) -> DataFrame:
    return aml_structuring(read_table(spark, root, "payment_events"))


AML_STRUCTURING_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
b AS (SELECT sender_id, tx_id, ts FROM p WHERE amount >= 9000.00 AND amount < 10000.00),
c AS (SELECT x.sender_id, x.tx_id, x.ts, count(*) AS n FROM b x JOIN b y
        ON x.sender_id = y.sender_id AND y.ts BETWEEN x.ts - INTERVAL 7 DAY AND x.ts
      GROUP BY x.sender_id, x.tx_id, x.ts)
SELECT sender_id, max(n) AS max_in_window, count(*) AS band_payments, min(ts) AS first_ts
FROM c GROUP BY sender_id HAVING max(n) >= 3
"""


# --- audit --------------------------------------------------------------------------------

def audit_completeness(audit: DataFrame, now: dt.datetime = NOW, days: int = 30,
                       required: Sequence[str] = ("session_id", "source_ip", "username")
                       ) -> DataFrame:
    """One row: events in the window, the prior window's count as the
    expectation, coverage, first and last event, and rows missing each
    required field (NULL or blank).  One scan, one aggregation."""
    lo = ts_lit(shift(now, -days, "d"))
    prior_lo = ts_lit(shift(now, -2 * days, "d"))
    rows = audit.filter((F.col("ts") >= prior_lo) & (F.col("ts") <= ts_lit(now)))
    cur = F.col("ts") >= lo
    missing = {f"missing_{f}": F.count_if(cur & (F.col(f).isNull() | (F.trim(F.col(f)) == "")))
               for f in required}
    out = rows.agg(F.count_if(cur).alias("events"),
                   F.count_if(~cur).alias("expected"),
                   F.min(F.when(cur, F.col("ts"))).alias("first_ts"),
                   F.max(F.when(cur, F.col("ts"))).alias("last_ts"),
                   *[m.alias(k) for k, m in missing.items()])
    return out.select("events", "expected",
                      F.when(F.col("expected") == 0, F.lit(None).cast("double"))
                       .otherwise(_pct(F.col("events"), F.col("expected"))).alias("coverage_pct"),
                      "first_ts", "last_ts", *missing)


def audit_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_completeness(read_table(spark, root, "audit_log"))


AUDIT_COMPLETENESS_SQL = """
WITH r AS (SELECT *, ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY AS cur FROM audit_log
           WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 60 DAY
             AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00')
SELECT count(*) FILTER (WHERE cur) AS events, count(*) FILTER (WHERE NOT cur) AS expected,
  CASE WHEN count(*) FILTER (WHERE NOT cur) = 0 THEN NULL
       ELSE 100.0 * count(*) FILTER (WHERE cur) / count(*) FILTER (WHERE NOT cur) END AS coverage_pct,
  min(ts) FILTER (WHERE cur) AS first_ts, max(ts) FILTER (WHERE cur) AS last_ts,
  count(*) FILTER (WHERE cur AND (session_id IS NULL OR trim(session_id) = '')) AS missing_session_id,
  count(*) FILTER (WHERE cur AND (source_ip IS NULL OR trim(source_ip) = '')) AS missing_source_ip,
  count(*) FILTER (WHERE cur AND (username IS NULL OR trim(username) = '')) AS missing_username
FROM r
"""


def audit_summary(audit: DataFrame, resource_prefix: str = "transactions-", now: dt.datetime = NOW,
                  days: int = 30) -> DataFrame:
    """Events, unique users and unique sessions per action and outcome for
    one scope (resources with a prefix), uncapped."""
    rows = audit.filter(F.col("resource").startswith(resource_prefix)
                        & (F.col("ts") >= ts_lit(shift(now, -days, "d"))))
    return rows.groupBy("action", "status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"))


def audit_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_summary(read_table(spark, root, "audit_log"))


AUDIT_SUMMARY_SQL = """
SELECT action, status, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions
FROM audit_log WHERE starts_with(resource, 'transactions-')
  AND ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY ALL
"""


# --- erasure ------------------------------------------------------------------------------

def gdpr_subject_records(accounts: DataFrame, events: DataFrame, onboarding: DataFrame
                         ) -> DataFrame:
    """For every closed account (a subject asking for erasure), the records
    still held about it in each source, their latest time and whether none
    remain.

    Records of other parties are dropped first; the rest is aggregated per
    party (map-side combined, so a party with a large share of events is
    pre-aggregated before the shuffle)."""
    subjects = accounts.filter(F.col("closed_at").isNotNull()).select("account_id")
    parties = (events.select("event_id", "ts", F.explode(F.array_distinct(
                   F.array(F.col("sender_id"), F.col("receiver_id")))).alias("account_id"))
                     .join(subjects, "account_id", "left_semi")
                     .dropDuplicates(["event_id", "account_id"]))
    pay = parties.groupBy("account_id").agg(F.count(F.lit(1)).alias("records"),
                                            F.max("ts").alias("last_record_ts"))
    onb = onboarding.join(subjects, "account_id", "left_semi").groupBy("account_id").agg(F.count(F.lit(1)).alias("records"),
                                               F.max("ts").alias("last_record_ts"))
    per_source = (pay.withColumn("source", F.lit("payment_events"))
                  .unionByName(onb.withColumn("source", F.lit("onboarding_events"))))
    grid = subjects.select("account_id", F.explode(F.array(
        F.lit("payment_events"), F.lit("onboarding_events"))).alias("source"))
    out = grid.join(per_source, ["account_id", "source"], "left")
    return out.select("account_id", "source",
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      "last_record_ts", (F.coalesce("records", F.lit(0)) == 0).alias("erased"))


def gdpr_subject_records_job(spark: SparkSession, root: str) -> DataFrame:
    return gdpr_subject_records(read_table(spark, root, "accounts"),
                                read_table(spark, root, "payment_events"),
                                read_table(spark, root, "onboarding_events"))


GDPR_SUBJECT_RECORDS_SQL = """
WITH s AS (SELECT account_id FROM accounts WHERE closed_at IS NOT NULL),
e AS (SELECT DISTINCT event_id, ts, sender_id, receiver_id FROM payment_events),
pe AS (SELECT s.account_id, count(e.event_id) AS records, max(e.ts) AS last_record_ts FROM s
       LEFT JOIN e ON e.sender_id = s.account_id OR e.receiver_id = s.account_id GROUP BY s.account_id),
oe AS (SELECT s.account_id, count(o.account_id) AS records, max(o.ts) AS last_record_ts FROM s
       LEFT JOIN onboarding_events o ON o.account_id = s.account_id GROUP BY s.account_id)
SELECT account_id, 'payment_events' AS source, records, last_record_ts, records = 0 AS erased FROM pe
UNION ALL
SELECT account_id, 'onboarding_events', records, last_record_ts, records = 0 FROM oe
"""


# --- retention ----------------------------------------------------------------------------

# Retention policies: (table, time column, minimum days kept, maximum days kept).
RETENTION_POLICIES = (
    ("audit_log", "ts", 365, None),
    ("payment_events", "ts", 90, None),
    ("app_logs", "ts", None, 30),
    ("spans", "start_ts", None, 14),
)


def retention_check(tables: dict[str, DataFrame], now: dt.datetime = NOW,
                    policies=RETENTION_POLICIES) -> DataFrame:
    """Per table: rows, oldest and newest time, whether the data reaches back
    the minimum period and how many rows are older than the maximum."""
    out = None
    for name, col, min_days, max_days in policies:
        t = F.col(col)
        covers = (F.min(t) <= ts_lit(shift(now, -min_days, "d"))) if min_days else F.lit(None)
        expired = (F.count_if(t < ts_lit(shift(now, -max_days, "d"))) if max_days
                   else F.lit(None).cast("bigint"))
        row = tables[name].agg(F.count(F.lit(1)).alias("rows"), F.min(t).alias("oldest_ts"),
                               F.max(t).alias("newest_ts"), covers.cast("boolean").alias("covers"),
                               expired.cast("bigint").alias("expired_rows"))
        row = row.select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def retention_check_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_table(spark, root, name) for name, *_ in RETENTION_POLICIES}
    return retention_check(tables)


RETENTION_CHECK_SQL = """
SELECT 'audit_log' AS table_name, count(*) AS rows, min(ts) AS oldest_ts, max(ts) AS newest_ts,
       min(ts) <= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 365 DAY AS covers, NULL::BIGINT AS expired_rows
FROM audit_log
UNION ALL
SELECT 'payment_events', count(*), min(ts), max(ts),
       min(ts) <= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 90 DAY, NULL FROM payment_events
UNION ALL
SELECT 'app_logs', count(*), min(ts), max(ts), NULL,
       count(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY) FROM app_logs
UNION ALL
SELECT 'spans', count(*), min(start_ts), max(start_ts), NULL,
       count(*) FILTER (WHERE start_ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 14 DAY) FROM spans
"""


# --- identifier quality -----------------------------------------------------------------------

def validate_bank_identifiers(events: DataFrame) -> DataFrame:
    """Every distinct IBAN and BIC value as stored, with the number of events
    using it, whether it is valid and why not.  Values are checked once
    each, after aggregation."""
    ids = events.select("event_id", F.inline(F.array(
        F.struct(F.lit("iban").alias("kind"), F.col("iban").alias("identifier")),
        F.struct(F.lit("bic").alias("kind"), F.col("swift_code").alias("identifier")))))
    counts = (ids.filter(F.col("identifier").isNotNull()).groupBy("kind", "identifier")
                 .agg(F.count_distinct("event_id").alias("events")))
    reason = F.when(F.col("kind") == "iban", iban_problem(F.col("identifier"))) \
              .otherwise(bic_problem(F.col("identifier")))
    return (counts.withColumn("reason", reason)
                  .select("kind", "identifier", "events", F.col("reason").isNull().alias("valid"),
                          "reason"))


def validate_bank_identifiers_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_bank_identifiers(read_table(spark, root, "payment_events"))


# --- onboarding funnel ---------------------------------------------------------------------------

ONBOARDING_STEPS = ("application_started", "identity_submitted", "documents_verified",
                    "kyc_approved", "account_funded")


def onboarding_funnel(steps_df: DataFrame, steps: Sequence[str] = ONBOARDING_STEPS) -> DataFrame:
    """Accounts reaching each step in order: step k counts when the account
    has step k at or after the time it reached step k-1 (the earliest
    qualifying time at each step).  The events are read and shuffled once, by
    account; every step's time is a minimum over the account's rows."""
    account, after = Window.partitionBy("account_id"), F.lit(True)
    reached = steps_df.select("account_id", "step", "ts").filter(F.col("step").isin(*steps))
    times = [f"_t{i}" for i in range(len(steps))]
    for time, step in zip(times, steps):
        reached = reached.withColumn(time, F.min(F.when((F.col("step") == step) & after, F.col("ts"))).over(account))
        after = F.col("ts") >= F.col(time)
    totals = reached.groupBy("account_id").agg(*[F.max(t).alias(t) for t in times]).agg(*[F.count(t).alias(t) for t in times])
    rows = totals.select(F.col(times[0]).alias("_started"), F.posexplode(F.array(*[
        F.struct(F.lit(step).alias("step"), F.col(t).alias("accounts")) for t, step in zip(times, steps)])).alias("_i", "_s"))
    return rows.select((F.col("_i") + 1).cast("int").alias("step_no"), "_s.step", "_s.accounts",
                       _pct(F.col("_s.accounts"), F.col("_started")).alias("pct_of_started"))


def onboarding_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_funnel(read_table(spark, root, "onboarding_events"))


ONBOARDING_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT account_id, step, ts FROM onboarding_events),
s1 AS (SELECT account_id, min(ts) AS t FROM e WHERE step = 'application_started' GROUP BY 1),
s2 AS (SELECT e.account_id, min(e.ts) AS t FROM e JOIN s1 USING (account_id)
       WHERE e.step = 'identity_submitted' AND e.ts >= s1.t GROUP BY 1),
s3 AS (SELECT e.account_id, min(e.ts) AS t FROM e JOIN s2 USING (account_id)
       WHERE e.step = 'documents_verified' AND e.ts >= s2.t GROUP BY 1),
s4 AS (SELECT e.account_id, min(e.ts) AS t FROM e JOIN s3 USING (account_id)
       WHERE e.step = 'kyc_approved' AND e.ts >= s3.t GROUP BY 1),
s5 AS (SELECT e.account_id, min(e.ts) AS t FROM e JOIN s4 USING (account_id)
       WHERE e.step = 'account_funded' AND e.ts >= s4.t GROUP BY 1),
c AS (SELECT 1 AS step_no, 'application_started' AS step, count(*) AS accounts FROM s1
      UNION ALL SELECT 2, 'identity_submitted', count(*) FROM s2
      UNION ALL SELECT 3, 'documents_verified', count(*) FROM s3
      UNION ALL SELECT 4, 'kyc_approved', count(*) FROM s4
      UNION ALL SELECT 5, 'account_funded', count(*) FROM s5)
SELECT step_no::INTEGER AS step_no, step, accounts,
       CASE WHEN (SELECT accounts FROM c WHERE step_no = 1) = 0 THEN NULL
            ELSE 100.0 * accounts / (SELECT accounts FROM c WHERE step_no = 1) END AS pct_of_started
FROM c
"""


# --- error-message shapes -------------------------------------------------------------------------

REQUEST_ID_RE = r"(?<![A-Za-z0-9-])req-[A-Za-z0-9-]*"


def message_pattern(message: Column) -> Column:
    """Shape of a log message: its first line with e-mails, IBANs, request
    ids and digit runs blanked, in that order."""
    first = F.substring_index(message, "\n", 1)
    shaped = F.regexp_replace(first, EMAIL_RE, "<email>")
    shaped = F.regexp_replace(shaped, IBAN_RE, "<iban>")
    shaped = F.regexp_replace(shaped, REQUEST_ID_RE, "<req>")
    return F.regexp_replace(shaped, r"[0-9]+", "<n>")


def error_patterns(logs: DataFrame, levels: Sequence[str] = ("ERROR", "WARN")) -> DataFrame:
    """Commonest shapes of error and warning messages with their line count,
    number of services and first log id."""
    rows = logs.filter(F.col("level").isin(*levels))
    return (rows.groupBy(message_pattern(F.col("message")).alias("pattern"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_distinct("service").alias("services"),
                     F.min("log_id").alias("first_log_id")))


def error_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    return error_patterns(read_table(spark, root, "app_logs"))


# --- alert quality --------------------------------------------------------------------------------

def alert_history(rules: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per rule, including rules that never fired: firings, reviewed
    firings, false positives and their share of reviewed firings."""
    per_rule = alerts.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("firings"),
        F.count(F.col("resolution")).alias("reviewed"),
        F.count_if(F.col("resolution") == "false_positive").alias("false_positives"))
    out = rules.select(F.col("id").alias("rule_id"), "name").join(per_rule, "rule_id", "left")
    return out.select("rule_id", "name",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("firings", "reviewed", "false_positives")]) \
        .withColumn("fp_share_pct", F.when(F.col("reviewed") == 0, F.lit(None).cast("double"))
                    .otherwise(_pct(F.col("false_positives"), F.col("reviewed"))))


def alert_history_job(spark: SparkSession, root: str) -> DataFrame:
    return alert_history(read_table(spark, root, "alert_rules"),
                         read_table(spark, root, "alert_events"))


ALERT_HISTORY_SQL = """
WITH a AS (SELECT rule_id, count(*) AS firings, count(resolution) AS reviewed,
                  count(*) FILTER (WHERE resolution = 'false_positive') AS false_positives
           FROM alert_events GROUP BY rule_id)
SELECT r.id AS rule_id, r.name, coalesce(firings, 0) AS firings, coalesce(reviewed, 0) AS reviewed,
       coalesce(false_positives, 0) AS false_positives,
       CASE WHEN coalesce(reviewed, 0) = 0 THEN NULL ELSE 100.0 * false_positives / reviewed END AS fp_share_pct
FROM alert_rules r LEFT JOIN a ON a.rule_id = r.id
"""


# --- degradation onset -------------------------------------------------------------------------------

def metric_series(spans: DataFrame, events: DataFrame, width_micros: int = MICROS["h"]) -> DataFrame:
    """Bucketed health series: per service, mean span latency and span error
    share; per payment rail, the share of payments ending in error.  One row
    per (source, entity, metric, bucket) with ``n``, the rows behind the value."""
    s = (spans.groupBy(F.col("service").alias("entity"),
                       bucket_start("start_ts", width_micros).alias("bucket"))
              .agg(F.avg("duration_ms").alias("latency_ms"), F.count(F.lit(1)).alias("n"),
                   _pct(F.count_if(F.col("outcome") == "failure"), F.count(F.lit(1))).alias("error_pct")))
    span_series = s.select(F.lit("spans").alias("source"), "entity", "bucket", "n", F.inline(F.array(
        F.struct(F.lit("latency_ms").alias("metric"), F.col("latency_ms").alias("value")),
        F.struct(F.lit("error_pct").alias("metric"), F.col("error_pct").alias("value")))))
    pays = latest_payments(events, None, ["payment_type", "status"])
    p = (pays.groupBy(F.col("payment_type").alias("entity"), bucket_start("ts", width_micros).alias("bucket"))
             .agg(_pct(F.count_if(F.col("status").isin(*ERROR_STATUSES)), F.count(F.lit(1))).alias("value"),
                  F.count(F.lit(1)).alias("n")))
    pay_series = p.select(F.lit("payments").alias("source"), "entity", "bucket", "n",
                          F.lit("error_pct").alias("metric"), "value")
    return span_series.unionByName(pay_series)


def degradation_onset(series: DataFrame, z: float = 3.0, min_rel: float = 0.25,
                      min_abs: dict[str, float] | None = None, min_run: int = 2,
                      flip_ratio: float = 0.3, min_count: int = 3) -> DataFrame:
    """Degradation episodes of each series: when each started, whether it
    still lasts, and how it developed.

    For a level metric the baseline is the series' median bucket value and
    its spread the median absolute deviation (MAD), both robust to the
    degraded stretch itself; a bucket is degraded when its value exceeds the
    median by more than ``z`` scaled MADs, by ``min_rel`` of the median and
    by the metric's ``min_abs`` floor.  For a rate (``*_pct``) the baseline
    is the series' overall rate and a bucket is degraded when its binomial
    z-score exceeds ``z`` and the rate exceeds the baseline by the floor.
    Buckets with fewer than ``min_count`` rows (when the series has an ``n``
    column) are left out.  Each run of at least ``min_run`` degraded buckets
    is an episode; its onset is the run's first bucket (single healthy buckets inside a
    run are bridged and counted as flips); ``ongoing`` says whether the run
    reaches the series' last bucket.  The shape is ``oscillation`` when
    more than ``flip_ratio`` of the run's buckets are bridged, ``ramp`` when
    the values rise across the run by more than half the initial jump, else
    ``step``.

    Every step works on bucketed rows per series, so a busy service costs no
    more than a quiet one."""
    floors = {"error_pct": 5.0, **(min_abs or {})}
    key = ["source", "entity", "metric"]
    w = Window.partitionBy(*key).orderBy("bucket")
    has_n = "n" in series.columns
    n = F.col("n") if has_n else F.lit(1)
    # Buckets with too few rows say nothing either way: they are left out,
    # so they neither start, end nor split an episode.
    if has_n:
        series = series.filter(F.col("n") >= min_count)
    # Baselines as window aggregates over one partitioning by series: the
    # bucketed series is computed and shuffled once.
    ws = Window.partitionBy(*key)
    dev = (series.withColumn("base_median", F.percentile("value", 0.5).over(ws))
                 .withColumn("_p0", F.sum(F.col("value") * n).over(ws) / F.sum(n).over(ws) / F.lit(100.0))
                 .withColumn("_n_all", F.sum(n).over(ws))
                 .withColumn("_last", F.max("bucket").over(ws))
                 .withColumn("base_mad", F.percentile(F.abs(F.col("value") - F.col("base_median")), 0.5).over(ws)))
    floor = F.lit(0.0)
    for metric, v in floors.items():
        floor = F.when(F.col("metric") == metric, F.lit(float(v))).otherwise(floor)
    margin = F.greatest(F.lit(z) * F.lit(1.4826) * F.col("base_mad"),
                        F.lit(min_rel) * F.abs(F.col("base_median")), floor)
    # Rates (metrics ending in _pct) are judged by a binomial z-score of the
    # bucket's count against the series' overall rate.
    p0 = F.greatest(F.col("_p0"), F.lit(1.0) / F.col("_n_all"))
    z_rate = (F.col("value") / F.lit(100.0) * n - n * p0) / F.sqrt(n * p0 * (F.lit(1.0) - p0))
    is_rate = F.col("metric").endswith("_pct")
    above = F.when(is_rate, (z_rate > F.lit(z)) & (F.col("value") > F.lit(100.0) * F.col("_p0") + floor)) \
             .otherwise(F.col("value") > F.col("base_median") + margin)
    scored = (dev
                    .withColumn("base_median", F.when(is_rate, F.lit(100.0) * F.col("_p0"))
                                .otherwise(F.col("base_median")))
                    .withColumn("degraded", F.coalesce(above, F.lit(False))))
    bridged = scored.withColumn(
        "hot", F.col("degraded") | (F.lag("degraded", 1, False).over(w) & F.lead("degraded", 1, False).over(w)))
    runs = (bridged.withColumn("_flip", (F.col("hot") != F.lag("hot", 1, False).over(w)).cast("int"))
                   .withColumn("_run", F.sum("_flip").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    hot_runs = (runs.filter("hot").groupBy(*key, "_run").agg(
        F.min("bucket").alias("onset"), F.max("bucket").alias("run_end"),
        F.count(F.lit(1)).alias("run_buckets"),
        F.first("_last").alias("_last"),
        F.count_if(~F.col("degraded")).alias("_bridged"),
        F.first("base_median").alias("baseline_value"),
        F.min_by("value", "bucket").alias("first_value"),
        F.max_by("value", "bucket").alias("current_value"),
        F.regr_slope("value", F.unix_seconds("bucket").cast("double")).alias("_slope"),
        (F.max(F.unix_seconds("bucket")) - F.min(F.unix_seconds("bucket"))).alias("_span_s"))
        .filter(F.col("run_buckets") >= min_run))
    jump = F.col("first_value") - F.col("baseline_value")
    rise = F.coalesce(F.col("_slope"), F.lit(0.0)) * F.col("_span_s")
    shape = (F.when(F.col("_bridged") > F.lit(flip_ratio) * F.col("run_buckets"), "oscillation")
              .when(rise > F.greatest(jump, F.lit(0.0)) * F.lit(0.5), "ramp")
              .otherwise("step"))
    return (hot_runs
                  .select(*key, "onset", "run_end", F.col("run_buckets").cast("int"),
                          (F.col("run_end") == F.col("_last")).alias("ongoing"),
                          shape.alias("shape"), "baseline_value", "current_value"))


def degradation_onset_job(spark: SparkSession, root: str) -> DataFrame:
    series = metric_series(read_table(spark, root, "spans"), read_table(spark, root, "payment_events"))
    return degradation_onset(series)


# --- settlement lag per corridor ------------------------------------------------------------------

def settlement_lag_by_corridor(events: DataFrame) -> DataFrame:
    """Per sender/receiver country pair: settled payments, and the mean,
    median and p95 (exact, interpolated) of settlement time (settled_at
    minus completed_at, in milliseconds), to spot slow corridors."""
    pays = latest_payments(events, None, ["status", "sender_country", "receiver_country",
                                          "completed_at", "settled_at"])
    lag = millis_between(F.col("settled_at"), F.col("completed_at"))
    rows = pays.filter((F.col("status") == "settled") & F.col("settled_at").isNotNull()
                       & F.col("completed_at").isNotNull()).withColumn("lag_ms", lag)
    return agg_percentiles(rows, ["sender_country", "receiver_country"], "lag_ms", {"p50_ms": 0.5, "p95_ms": 0.95}, {
        "payments": F.count(F.lit(1)), "avg_ms": F.avg("lag_ms")})


def settlement_lag_by_corridor_job(spark: SparkSession, root: str) -> DataFrame:
    return settlement_lag_by_corridor(read_table(spark, root, "payment_events"))


SETTLEMENT_LAG_BY_CORRIDOR_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
s AS (SELECT sender_country, receiver_country,
             (epoch_us(settled_at) - epoch_us(completed_at)) / 1000.0 AS lag_ms
      FROM p WHERE status = 'settled' AND settled_at IS NOT NULL AND completed_at IS NOT NULL)
SELECT sender_country, receiver_country, count(*) AS payments, avg(lag_ms) AS avg_ms,
       quantile_cont(lag_ms, 0.5) AS p50_ms, quantile_cont(lag_ms, 0.95) AS p95_ms
FROM s GROUP BY ALL
"""
