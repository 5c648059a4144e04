"""Workflow reports hold every step, each equal to its own job."""

from __future__ import annotations

from ledgerlens.plans import correlate, investigate, workflows


def _sections(df):
    return {r["section"] for r in df.select("section").distinct().collect()}


def test_failed_transaction_report(spark, sf001):
    rep = workflows.failed_transaction_investigation_job(spark, sf001).cache()
    assert {"concentration", "comparison", "top_errors", "telemetry"} <= _sections(rep)
    conc = investigate.failure_concentration_job(spark, sf001)
    total = sum(r["failures"] for r in conc.filter("dimension = 'status'").collect())
    got = sum(r["value"] for r in rep.filter("section = 'concentration' AND metric = 'failures' "
                                             "AND subject LIKE 'status=%'").collect())
    assert got == total
    assert rep.filter("section = 'telemetry'").select("subject").distinct().count() == 168


def test_performance_report(spark, sf001):
    rep = workflows.performance_investigation_job(spark, sf001).cache()
    assert {"baseline", "correlation", "bottleneck"} <= _sections(rep)
    top = correlate.service_dependencies_job(spark, sf001).filter("rank = 1").first()
    row = rep.filter("section = 'bottleneck' AND metric = 'rank' AND value = 1").first()
    assert row["subject"] == f"{top['caller']}->{top['callee']}"


def test_compliance_report(spark, sf001):
    rep = workflows.compliance_audit_report_job(spark, sf001).cache()
    assert {"completeness", "scoped_events", "cross_check"} <= _sections(rep)
    comp = investigate.audit_completeness_job(spark, sf001).first()
    got = rep.filter("section = 'completeness' AND metric = 'events'").first()["value"]
    assert got == comp["events"]
