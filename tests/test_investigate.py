"""Investigation jobs against SQL or brute-force restatements."""

from __future__ import annotations

import os
import zlib

import pyarrow.parquet as pq
import pytest

from sqlcheck import assert_same, duck
from ledgerlens.plans import investigate as inv

CASES = [
    (inv.failure_concentration_job, inv.FAILURE_CONCENTRATION_SQL),
    (inv.failure_vs_success_job, inv.FAILURE_VS_SUCCESS_SQL),
    (inv.baseline_comparison_job, inv.BASELINE_COMPARISON_SQL),
    (inv.latency_profile_job, inv.LATENCY_PROFILE_SQL),
    (inv.aml_frequency_outliers_job, inv.AML_FREQUENCY_OUTLIERS_SQL),
    (inv.aml_structuring_job, inv.AML_STRUCTURING_SQL),
    (inv.audit_completeness_job, inv.AUDIT_COMPLETENESS_SQL),
    (inv.audit_summary_job, inv.AUDIT_SUMMARY_SQL),
    (inv.gdpr_subject_records_job, inv.GDPR_SUBJECT_RECORDS_SQL),
    (inv.retention_check_job, inv.RETENTION_CHECK_SQL),
    (inv.onboarding_funnel_job, inv.ONBOARDING_FUNNEL_SQL),
    (inv.alert_history_job, inv.ALERT_HISTORY_SQL),
    (inv.settlement_lag_by_corridor_job, inv.SETTLEMENT_LAG_BY_CORRIDOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_investigate_against_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root), sql)


def _iban_ok(v: str) -> str | None:
    import re
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", v):
        return "format"
    moved = v[4:] + v[:4]
    num = int("".join(str(int(c, 36)) for c in moved))
    return None if num % 97 == 1 else "checksum"


def _bic_ok(v: str) -> str | None:
    import re
    return None if re.fullmatch(r"[A-Z]{4}[A-Z]{2}[A-Z0-9]{2}([A-Z0-9]{3})?", v) else "format"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identifiers_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = pq.read_table(os.path.join(root, "payment_events.parquet"),
                         columns=["event_id", "iban", "swift_code"]).to_pylist()
    want: dict = {}
    for r in rows:
        for kind, v in (("iban", r["iban"]), ("bic", r["swift_code"])):
            if v is not None:
                want.setdefault((kind, v), set()).add(r["event_id"])
    got = {(r["kind"], r["identifier"]): r for r in inv.validate_bank_identifiers_job(spark, root).collect()}
    assert set(got) == set(want)
    for (kind, v), ids in want.items():
        g = got[(kind, v)]
        reason = _iban_ok(v) if kind == "iban" else _bic_ok(v)
        assert g["events"] == len(ids)
        assert g["reason"] == reason and g["valid"] == (reason is None)


def test_iban_check_digits_known_values(spark):
    from ledgerlens.functions.identifiers import iban_problem
    from pyspark.sql import functions as F
    # Published example IBANs with valid check digits, and altered copies.
    vals = ["GB82WEST12345698765432", "DE89370400440532013000", "NL91ABNA0417164300",
            "GB82WEST12345698765433", "de89370400440532013000", "DE89 3704 0044 0532 0130 00"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(iban_problem(F.col("v"))).collect()]
    assert got == [None, None, None, "checksum", "format", "format"]


def test_error_patterns_brute_force(spark, sf001):
    import re
    from collections import defaultdict
    from masks_oracle import EMAIL, IBAN
    rows = pq.read_table(os.path.join(sf001, "app_logs.parquet")).to_pylist()
    agg = defaultdict(lambda: [0, set(), None])
    for r in rows:
        if r["level"] not in ("ERROR", "WARN"):
            continue
        p = r["message"].split("\n", 1)[0]
        p = EMAIL.sub("<email>", p)
        p = IBAN.sub("<iban>", p)
        p = re.sub(r"(?<![A-Za-z0-9-])req-[A-Za-z0-9-]*", "<req>", p)
        p = re.sub(r"[0-9]+", "<n>", p)
        a = agg[p]
        a[0] += 1
        a[1].add(r["service"])
        a[2] = r["log_id"] if a[2] is None else min(a[2], r["log_id"])
    got = {r["pattern"]: (r["lines"], r["services"], r["first_log_id"])
           for r in inv.error_patterns_job(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in agg.items()}


def test_degradation_finds_slow_service(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    base = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(200):
        for k in range(5):
            slow = h >= 150
            # steady latency around 100 ms, then a step to 400 ms
            rows.append((f"api", base + dt.timedelta(hours=h, minutes=k),
                         (400.0 if slow else 100.0) + (zlib.crc32(f"{h}-{k}".encode()) % 7), "success"))
    spans = spark.createDataFrame(rows, "service string, start_ts timestamp, duration_ms double, outcome string")
    series = (spans.groupBy(F.lit("spans").alias("source"), F.col("service").alias("entity"),
                            F.lit("latency_ms").alias("metric"),
                            F.timestamp_seconds(F.floor(F.unix_seconds("start_ts") / 3600) * 3600).alias("bucket"))
                   .agg(F.avg("duration_ms").alias("value")))
    out = inv.degradation_onset(series).collect()
    assert len(out) == 1
    r = out[0]
    assert r["onset"] == (base + dt.timedelta(hours=150)).replace(tzinfo=None)
    assert r["ongoing"] is True and r["shape"] == "step"


def test_degradation_job_runs(spark, sf001):
    rows = inv.degradation_onset_job(spark, sf001).collect()
    assert all(r["shape"] in ("step", "ramp", "oscillation") for r in rows)
