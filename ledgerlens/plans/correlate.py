"""Cross-source jobs: reconcile the audit trail with gateway logs, line up
telemetry per hour, trace transactions across sources, screen payments
against the watchlist and map service dependencies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import MICROS, hour_start, millis_between, shift, ts_lit
from ledgerlens.operators.aggs import agg_percentiles
from ledgerlens.operators.dedup import distinct_events, latest_payments
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.search import ordered_steps
from ledgerlens.plans.common import ERROR_STATUSES, NOW
from ledgerlens.sources.tables import read_table


# --- audit trail against gateway logs ------------------------------------------------------

def reconcile_audit_logs(audit: DataFrame, logs: DataFrame) -> DataFrame:
    """Requests missing on either side, or whose outcomes disagree: the
    audit says success while the gateway answered 400 or more (a missing
    status counts as not below 400), or the reverse.  Each side is first
    reduced to its earliest row per request id."""
    a = _first_by(audit.filter(F.col("request_id").isNotNull()).select(
        "request_id", "audit_id", F.col("status").alias("audit_status"), F.col("ts").alias("audit_ts")),
        "request_id", "audit_id")
    g = _first_by(logs.filter(F.col("request_id").isNotNull()).select(
        "request_id", "log_id", "http_status", F.col("ts").alias("log_ts")), "request_id", "log_id")
    j = a.join(g, "request_id", "full_outer")
    ok_audit = F.col("audit_status") == "success"
    ok_log = F.coalesce(F.col("http_status") < 400, F.lit(False))
    disc = (F.when(F.col("log_id").isNull(), "missing_in_logs")
             .when(F.col("audit_id").isNull(), "missing_in_audit")
             .when(ok_audit != ok_log, "outcome_mismatch"))
    return (j.withColumn("discrepancy", disc).filter(F.col("discrepancy").isNotNull())
             .select("request_id", "audit_status", "http_status", "audit_ts", "log_ts", "discrepancy"))


def _first_by(df: DataFrame, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def reconcile_audit_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_audit_logs(read_table(spark, root, "audit_log"), read_table(spark, root, "app_logs"))


RECONCILE_AUDIT_LOGS_SQL = """
WITH a AS (SELECT * FROM (SELECT request_id, audit_id, status AS audit_status, ts AS audit_ts,
             row_number() OVER (PARTITION BY request_id ORDER BY audit_id) r
           FROM audit_log WHERE request_id IS NOT NULL) WHERE r = 1),
g AS (SELECT * FROM (SELECT request_id, log_id, http_status, ts AS log_ts,
             row_number() OVER (PARTITION BY request_id ORDER BY log_id) r
           FROM app_logs WHERE request_id IS NOT NULL) WHERE r = 1),
j AS (SELECT coalesce(a.request_id, g.request_id) AS request_id, audit_id, audit_status, audit_ts,
             log_id, http_status, log_ts FROM a FULL OUTER JOIN g ON a.request_id = g.request_id)
SELECT request_id, audit_status, http_status, audit_ts, log_ts,
  CASE WHEN log_id IS NULL THEN 'missing_in_logs' WHEN audit_id IS NULL THEN 'missing_in_audit'
       ELSE 'outcome_mismatch' END AS discrepancy
FROM j WHERE log_id IS NULL OR audit_id IS NULL
   OR (audit_status = 'success') != coalesce(http_status < 400, false)
"""


# --- telemetry per hour ---------------------------------------------------------------------

def correlate_sources(spark: SparkSession, spans: DataFrame, logs: DataFrame, events: DataFrame,
                      start: dt.datetime, hours: int, slow_ms: float = 1000.0) -> DataFrame:
    """Slow spans, error log lines and failed payment events per hour of
    ``[start, start + hours)``, every hour present.  Each source is reduced
    to at most ``hours`` rows before the joins, so the joins are on a spine
    of known size."""
    lo, hi = ts_lit(start), ts_lit(shift(start, hours, "h"))
    spine = spark.range(hours).select(
        F.timestamp_micros(F.unix_micros(lo) + F.col("id") * F.lit(MICROS["h"])).alias("hour_start"))
    slow = (spans.filter((F.col("start_ts") >= lo) & (F.col("start_ts") < hi)
                         & (F.col("duration_ms") > slow_ms))
                 .groupBy(hour_start("start_ts").alias("hour_start"))
                 .agg(F.count(F.lit(1)).alias("slow_spans")))
    errs = (logs.filter((F.col("ts") >= lo) & (F.col("ts") < hi) & (F.col("level") == "ERROR"))
                .groupBy(hour_start("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("error_logs")))
    fails = (events.filter((F.col("ts") >= lo) & (F.col("ts") < hi) & F.col("status").isin(*ERROR_STATUSES))
                   .groupBy(hour_start("ts").alias("hour_start"))
                   .agg(F.count_distinct("event_id").alias("failed_payments")))
    out = spine
    for part in (slow, errs, fails):
        out = out.join(F.broadcast(part), "hour_start", "left")
    return out.select("hour_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("slow_spans", "error_logs", "failed_payments")])


def correlate_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return correlate_sources(spark, read_table(spark, root, "spans"), read_table(spark, root, "app_logs"),
                             read_table(spark, root, "payment_events"), shift(NOW, -7, "d"), 7 * 24)


CORRELATE_SOURCES_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-24 00:00:00+00',
                                         TIMESTAMPTZ '2026-11-30 23:00:00+00', INTERVAL 1 HOUR)) AS hour_start),
s AS (SELECT to_timestamp(floor(epoch(start_ts) / 3600) * 3600) AS hour_start, count(*) AS n FROM spans
      WHERE duration_ms > 1000 GROUP BY 1),
l AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS n FROM app_logs
      WHERE level = 'ERROR' GROUP BY 1),
p AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(DISTINCT event_id) AS n
      FROM payment_events WHERE status IN ('failed', 'rejected', 'error') GROUP BY 1)
SELECT h.hour_start, coalesce(s.n, 0) AS slow_spans, coalesce(l.n, 0) AS error_logs,
       coalesce(p.n, 0) AS failed_payments
FROM h LEFT JOIN s USING (hour_start) LEFT JOIN l USING (hour_start) LEFT JOIN p USING (hour_start)
"""


# --- transaction traces ---------------------------------------------------------------------

def trace_transactions(spans: DataFrame, logs: DataFrame, events: DataFrame) -> DataFrame:
    """The ordered path of each traced transaction (a tx id seen in spans)
    across spans, log lines and payment status events, with the gap to the
    previous record.  Logs and events are semi-joined to the traced ids
    before the ordering, which is numbered in parallel so that even a
    transaction with a very large share of the records is not gathered into
    one task."""
    traced = spans.filter(F.col("tx_id").isNotNull()).select("tx_id").distinct()
    s = spans.filter(F.col("tx_id").isNotNull()).select(
        "tx_id", F.lit("span").alias("source"), F.col("span_id").alias("record_id"),
        F.col("service").alias("label"), F.col("start_ts").alias("ts"))
    lg = logs.join(traced, "tx_id", "left_semi").select(
        "tx_id", F.lit("log").alias("source"), F.col("log_id").alias("record_id"),
        F.col("service").alias("label"), "ts")
    ev = distinct_events(events.join(traced, "tx_id", "left_semi"), ["tx_id", "status", "ts"]).select(
        "tx_id", F.lit("payment").alias("source"), F.col("event_id").alias("record_id"),
        F.col("status").alias("label"), "ts")
    records = s.unionByName(lg).unionByName(ev)
    steps = ordered_steps(records, "tx_id", [F.col("ts").asc(), F.col("source").asc(),
                                             F.col("record_id").asc()], "step", ["ts"])
    return steps.select("tx_id", F.col("step").cast("int"), "source", "record_id", "label", "ts",
                        millis_between(F.col("ts"), F.col("prev_ts")).alias("gap_ms"))


def trace_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return trace_transactions(read_table(spark, root, "spans"), read_table(spark, root, "app_logs"),
                              read_table(spark, root, "payment_events"))


TRACE_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT tx_id FROM spans WHERE tx_id IS NOT NULL),
r AS (SELECT tx_id, 'span' AS source, span_id AS record_id, service AS label, start_ts AS ts
      FROM spans WHERE tx_id IS NOT NULL
      UNION ALL
      SELECT tx_id, 'log', log_id, service, ts FROM app_logs WHERE tx_id IN (SELECT tx_id FROM t)
      UNION ALL
      SELECT DISTINCT tx_id, 'payment', event_id, status, ts FROM payment_events
      WHERE tx_id IN (SELECT tx_id FROM t))
SELECT tx_id, CAST(row_number() OVER w AS INTEGER) AS step, source, record_id, label, ts,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000.0 AS gap_ms
FROM r WINDOW w AS (PARTITION BY tx_id ORDER BY ts, source, record_id)
"""


# --- watchlist screening ------------------------------------------------------------------------

def _norm_iban(c):
    return F.upper(F.regexp_replace(c, r"(?U)\s+", ""))


def screen_watchlist(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Payments whose sender, receiver or (normalised) beneficiary IBAN is
    on the watchlist at the time of payment.

    Both sides are turned into tagged match keys (``p:<party id>`` and
    ``i:<IBAN>``) so the three checks are one equi-join.  The watchlist is
    broadcast only after its size is checked."""
    pays = latest_payments(events, None, ["sender_id", "receiver_id", "iban", "amount", "currency"])
    keys = pays.select("tx_id", "ts", "amount", "currency", F.inline(F.array(
        F.struct(F.lit("sender").alias("side"),
                 F.concat(F.lit("p:"), F.col("sender_id").cast("string")).alias("key")),
        F.struct(F.lit("receiver").alias("side"),
                 F.concat(F.lit("p:"), F.col("receiver_id").cast("string")).alias("key")),
        F.struct(F.lit("iban").alias("side"),
                 F.concat(F.lit("i:"), _norm_iban(F.col("iban"))).alias("key"))))).filter(
        F.col("key").isNotNull())
    wl = watchlist.select("entry_id", "party_id", "list_name", "listed_at", "delisted_at", F.inline(F.array(
        F.struct(F.lit("party").alias("kind"), F.concat(F.lit("p:"), F.col("party_id").cast("string")).alias("key")),
        F.struct(F.lit("iban").alias("kind"), F.concat(F.lit("i:"), _norm_iban(F.col("iban"))).alias("key"))))
    ).filter(F.col("key").isNotNull()).drop("kind")
    hits = keys.join(broadcast_if_small(wl), "key")
    active = (F.col("listed_at") <= F.col("ts")) & (F.col("delisted_at").isNull() | (F.col("ts") < F.col("delisted_at")))
    return (hits.filter(active)
                .select("tx_id", "side", "entry_id", "party_id", "list_name", "amount", "currency", "ts")
                .dropDuplicates(["tx_id", "side", "entry_id"]))


def screen_watchlist_job(spark: SparkSession, root: str) -> DataFrame:
    return screen_watchlist(read_table(spark, root, "payment_events"), read_table(spark, root, "watchlist"))


SCREEN_WATCHLIST_SQL = r"""
WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts DESC, event_id DESC) rn
    FROM payment_events) WHERE rn = 1),
act AS (SELECT p.*, w.entry_id, w.party_id, w.list_name, w.iban AS w_iban FROM p JOIN watchlist w
        ON w.listed_at <= p.ts AND (w.delisted_at IS NULL OR p.ts < w.delisted_at))
SELECT DISTINCT tx_id, 'sender' AS side, entry_id, party_id, list_name, amount, currency, ts FROM act
  WHERE sender_id = party_id
UNION
SELECT DISTINCT tx_id, 'receiver', entry_id, party_id, list_name, amount, currency, ts FROM act
  WHERE receiver_id = party_id
UNION
SELECT DISTINCT tx_id, 'iban', entry_id, party_id, list_name, amount, currency, ts FROM act
  WHERE upper(regexp_replace(iban, '\s+', '', 'g')) = upper(regexp_replace(w_iban, '\s+', '', 'g'))
"""


# --- service dependencies ----------------------------------------------------------------------

def service_dependencies(spans: DataFrame) -> DataFrame:
    """Caller-to-callee edges: child spans joined to their parent span in the
    same trace, then per (caller, callee) the calls, mean and p95 child
    latency and failures, ranked by mean latency."""
    parents = spans.select("trace_id", F.col("span_id").alias("parent_span_id"),
                           F.col("service").alias("caller"))
    children = spans.filter(F.col("parent_span_id").isNotNull()).select(
        "trace_id", "parent_span_id", F.col("service").alias("callee"), "duration_ms", "outcome")
    edges = children.join(parents, ["trace_id", "parent_span_id"])
    per = agg_percentiles(edges, ["caller", "callee"], "duration_ms", {"p95_ms": 0.95}, {
        "calls": F.count(F.lit(1)), "avg_ms": F.avg("duration_ms"),
        "failures": F.count_if(F.col("outcome") == "failure")}).select(
        "caller", "callee", "calls", "avg_ms", "p95_ms", "failures")
    w = Window.orderBy(F.col("avg_ms").desc(), F.col("caller").asc(), F.col("callee").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def service_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    return service_dependencies(read_table(spark, root, "spans"))


SERVICE_DEPENDENCIES_SQL = """
WITH e AS (SELECT p.service AS caller, c.service AS callee, c.duration_ms, c.outcome
           FROM spans c JOIN spans p ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id),
g AS (SELECT caller, callee, count(*) AS calls, avg(duration_ms) AS avg_ms,
             quantile_cont(duration_ms, 0.95) AS p95_ms,
             count(*) FILTER (WHERE outcome = 'failure') AS failures FROM e GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY avg_ms DESC, caller, callee) AS INTEGER) AS rank FROM g
"""


# --- name screening ---------------------------------------------------------------------------

def screen_names(events: DataFrame, accounts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Payments whose sender or receiver account holder's name matches a
    watchlist name, in either written form, while the entry is active.

    Account holders are matched to the watchlist first (both sides reduced
    to a name key; the watchlist broadcast behind a size check), which
    leaves a short list of listed accounts; only then are payments joined to
    that list, so a busy account never meets a shuffle join on its id."""
    from ledgerlens.functions.names import name_key
    wl = watchlist.select("entry_id", "list_name", F.col("name").alias("watch_name"), "listed_at",
                          "delisted_at", name_key(F.col("name")).alias("_key")).filter(F.col("_key") != "")
    holders = accounts.select("account_id", "customer_name", name_key(F.col("customer_name")).alias("_key"))
    listed = holders.join(broadcast_if_small(wl), "_key").drop("_key")
    pays = latest_payments(events, None, ["sender_id", "receiver_id", "amount", "currency"])
    sides = pays.select("tx_id", "ts", "amount", "currency", F.inline(F.array(
        F.struct(F.lit("sender").alias("side"), F.col("sender_id").alias("account_id")),
        F.struct(F.lit("receiver").alias("side"), F.col("receiver_id").alias("account_id"))))
    ).filter(F.col("account_id").isNotNull())
    hits = sides.join(broadcast_if_small(listed), "account_id")
    active = (F.col("listed_at") <= F.col("ts")) & (F.col("delisted_at").isNull() | (F.col("ts") < F.col("delisted_at")))
    return hits.filter(active).select("tx_id", "side", "account_id", "customer_name", "entry_id", "list_name",
                                      "watch_name", "amount", "currency", "ts")


def watchlist_name_screening_job(spark: SparkSession, root: str) -> DataFrame:
    return screen_names(read_table(spark, root, "payment_events"), read_table(spark, root, "accounts"),
                        read_table(spark, root, "watchlist"))
