"""Investigation workflows assembled into one report each.

A report is a long table: ``section`` (which step), ``subject`` (what the row
is about: a dimension value, a service, an hour ...), ``metric``, a numeric
``value`` and a free-text ``note``.  Each section is an existing job; the
report is their union, so every step stays a distributed job and the
report itself is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import shift
from ledgerlens.plans import banking, correlate, investigate
from ledgerlens.plans.common import NOW
from ledgerlens.sources.tables import read_table

REPORT_COLUMNS = ("section", "subject", "metric", "value", "note")


def _rows(df: DataFrame, section: str, subject: Column, metrics: dict[str, Column],
          note: Column | None = None) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into report rows."""
    pairs = F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value"))
                      for k, v in metrics.items()])
    return df.select(F.lit(section).alias("section"), subject.cast("string").alias("subject"),
                     F.inline(pairs), (note if note is not None else F.lit(None)).cast("string").alias("note"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def failed_transaction_investigation(spark: SparkSession, events: DataFrame, logs: DataFrame,
                                     spans: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """Incident report on failed payments: where failures concentrate, how
    they differ from successes, the commonest error codes, when error rates
    started to rise per rail, and failures lined up with slow spans and
    error logs over the last week."""
    conc = investigate.failure_concentration(events, now)
    comp = investigate.failure_vs_success(events)
    top = banking.top_error_codes(events)
    onset = investigate.degradation_onset(investigate.metric_series(spans, events)).filter(
        F.col("source") == "payments")
    tele = correlate.correlate_sources(spark, spans, logs, events, shift(now, -7, "d"), 7 * 24)
    return _union([
        _rows(conc, "concentration", F.concat_ws("=", "dimension", F.coalesce("value", F.lit("null"))),
              {"failures": F.col("failures"), "share_pct": F.col("share_pct")}),
        _rows(comp, "comparison", F.col("outcome"), {"value": F.col("value")}, F.col("metric")),
        _rows(top.filter(F.col("sample_rank") == 1), "top_errors", F.col("error_code"),
              {"code_rank": F.col("code_rank"), "failures": F.col("failures")}, F.col("error_message")),
        _rows(onset, "onset", F.col("entity"),
              {"run_buckets": F.col("run_buckets"), "baseline_pct": F.col("baseline_value"),
               "current_pct": F.col("current_value")},
              F.concat_ws(" ", F.col("onset").cast("string"), F.col("shape"),
                          F.when(F.col("ongoing"), "ongoing").otherwise("over"))),
        _rows(tele, "telemetry", F.col("hour_start"),
              {"failed_payments": F.col("failed_payments"), "error_logs": F.col("error_logs"),
               "slow_spans": F.col("slow_spans")}),
    ])


def failed_transaction_investigation_job(spark: SparkSession, root: str) -> DataFrame:
    return failed_transaction_investigation(spark, read_table(spark, root, "payment_events"),
                                            read_table(spark, root, "app_logs"),
                                            read_table(spark, root, "spans"))


def performance_investigation(spark: SparkSession, spans: DataFrame, logs: DataFrame, events: DataFrame,
                              now: dt.datetime = NOW) -> DataFrame:
    """Performance report: per service the current window against its
    baseline, when latency started to degrade and how, telemetry lined up
    per hour, and the slowest caller-to-callee dependencies."""
    base = investigate.baseline_comparison(spans, now)
    onset = investigate.degradation_onset(investigate.metric_series(spans, events)).filter(
        F.col("source") == "spans")
    tele = correlate.correlate_sources(spark, spans, logs, events, shift(now, -7, "d"), 7 * 24)
    deps = correlate.service_dependencies(spans).filter(F.col("rank") <= 10)
    return _union([
        _rows(base, "baseline", F.concat_ws("/", "service", "period"),
              {"spans": F.col("spans"), "avg_ms": F.col("avg_ms"), "p95_ms": F.col("p95_ms"),
               "per_minute": F.col("per_minute"), "error_pct": F.col("error_pct")}),
        _rows(onset, "inflection", F.concat_ws("/", "entity", "metric"),
              {"run_buckets": F.col("run_buckets"), "baseline": F.col("baseline_value"),
               "current": F.col("current_value")},
              F.concat_ws(" ", F.col("onset").cast("string"), F.col("shape"),
                          F.when(F.col("ongoing"), "ongoing").otherwise("over"))),
        _rows(tele, "correlation", F.col("hour_start"),
              {"slow_spans": F.col("slow_spans"), "error_logs": F.col("error_logs"),
               "failed_payments": F.col("failed_payments")}),
        _rows(deps, "bottleneck", F.concat_ws("->", "caller", "callee"),
              {"rank": F.col("rank"), "calls": F.col("calls"), "avg_ms": F.col("avg_ms"),
               "p95_ms": F.col("p95_ms"), "failures": F.col("failures")}),
    ])


def performance_investigation_job(spark: SparkSession, root: str) -> DataFrame:
    return performance_investigation(spark, read_table(spark, root, "spans"),
                                     read_table(spark, root, "app_logs"),
                                     read_table(spark, root, "payment_events"))


def compliance_audit_report(spark: SparkSession, audit: DataFrame, logs: DataFrame,
                            scope_prefix: str = "transactions-", now: dt.datetime = NOW,
                            days: int = 30) -> DataFrame:
    """Compliance report for one audit scope and period: completeness of the
    trail, hours without events (as runs), scoped events per action and
    outcome, the cross-check against gateway logs and per-user totals for
    exports and denied access."""
    comp = investigate.audit_completeness(audit, now, days)
    gaps = banking.audit_trail_gaps(audit, spark, shift(now, -days, "d"), days * 24)
    runs = gaps.groupBy("gap_run").agg(F.min("hour_start").alias("start"), F.first("run_hours").alias("hours"))
    scoped = investigate.audit_summary(audit, scope_prefix, now, days)
    recon = (correlate.reconcile_audit_logs(audit, logs).groupBy("discrepancy")
             .agg(F.count(F.lit(1)).alias("requests")))
    recent = audit.filter(F.col("ts") >= F.lit(shift(now, -days, "d")))
    users = (recent.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("action") == "export").alias("exports"),
        F.count_if(F.col("status") == "denied").alias("denied"))
        .filter((F.col("exports") > 0) | (F.col("denied") > 0)))
    return _union([
        _rows(comp, "completeness", F.lit("audit_log"),
              {"events": F.col("events"), "expected": F.col("expected"),
               "coverage_pct": F.col("coverage_pct"), "missing_session_id": F.col("missing_session_id"),
               "missing_source_ip": F.col("missing_source_ip"), "missing_username": F.col("missing_username")},
              F.concat_ws(" .. ", F.col("first_ts").cast("string"), F.col("last_ts").cast("string"))),
        _rows(runs, "gaps", F.col("gap_run"), {"hours": F.col("hours")}, F.col("start").cast("string")),
        _rows(scoped, "scoped_events", F.concat_ws("/", "action", "status"),
              {"events": F.col("events"), "unique_users": F.col("unique_users"),
               "unique_sessions": F.col("unique_sessions")}),
        _rows(recon, "cross_check", F.col("discrepancy"), {"requests": F.col("requests")}),
        _rows(users, "user_activity", F.col("user_id"),
              {"events": F.col("events"), "exports": F.col("exports"), "denied": F.col("denied")}),
    ])


def compliance_audit_report_job(spark: SparkSession, root: str) -> DataFrame:
    return compliance_audit_report(spark, read_table(spark, root, "audit_log"),
                                   read_table(spark, root, "app_logs"))
